-- uses: scan_page_snapshots
SELECT feed, run_date, page_num, byte_count, html_md5 FROM scan_page_snapshots WHERE byte_count > 0
