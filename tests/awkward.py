"""Small synthetic input tables covering edge cases: ties, nulls, duplicates and malformed data."""

import random
import unicodedata
from datetime import date, datetime, time, timedelta
from html import escape

from estateflow.schemas import CARD_FIELDS, TEXT_COLUMNS

SAIGON, HANOI = "Hồ Chí Minh", "Hà Nội"
MAIN_FEED = "nha_dat_ban_tp_hcm"
RUN_DATES = [date(2024, 3, 8), date(2024, 3, 10), date(2024, 3, 11)]


def to_nfd(text):
    return unicodedata.normalize("NFD", text)


def feed(name, deal="sale", city=SAIGON, kind=None, url_template=None):
    template = (
        url_template
        or f"https://listings.example.com/{name.replace('_', '-')}/p{{}}?sortValue=1"
    )
    return dict(feed=name, url_template=template, deal=deal, city=city, kind=kind)


FEEDS = [
    feed(MAIN_FEED),
    feed("flats", kind="flat"),
    feed("houses", city=HANOI, kind="house"),
    feed("rents", "rent"),
    feed(
        "rent_flats",
        "rent",
        kind="flat",
        url_template="https://listings.example.com/other-name/p{}/p{}?n={}",
    ),
    feed("only_undated", "rent", HANOI),
    feed("never_stored", url_template="no-slashes"),
    feed("idle"),
]
STORED_FEEDS = [
    MAIN_FEED,
    MAIN_FEED,
    "flats",
    "houses",
    "rents",
    "rent_flats",
    "only_undated",
    "retired",
]
CRAWLED_FEEDS = [
    MAIN_FEED,
    "rent_flats",
    "only_undated",
    "never_stored",
    "unconfigured",
]

_HEADLINE = "Bán nhà mặt tiền view sông gần chợ sổ riêng"
TITLES = [
    *[_HEADLINE] * 6,
    _HEADLINE.upper() + "!!!",
    to_nfd(_HEADLINE),
    _HEADLINE + " đẹp",
    _HEADLINE + " đẹp xinh 3PN",
    _HEADLINE + " đẹp xinh 3PN 50m2 mới",
    ' a "quoted", back\\slash\nand a line ',
    "\\",
    "🔥",
    "Bán",
    "bán.",
    "dài " * 9000,
    "",
    None,
]
MISSPELLED_ADDRESSES = ["Q. giao\xa0 tri", "Oanh Duok", to_nfd("Đằng Khanh"), "Quận"]
ADDRESSES = [
    *["Oanh Dược"] * 9,
    "Giao Trĩ",
    "Giao Trĩ",
    *MISSPELLED_ADDRESSES,
    "",
    None,
]
PRICES = [
    *["5 tỷ", "5,2 tỷ", "4,9\xa0tỷ", "4.800 triệu", "100 triệu/m²", "2,5 tỷ"] * 3,
    "12 triệu/tháng",
    "5.200 tỷ",
    "0,0005 nghìn",
    "0 tỷ",
    "2.5 tỷ",
    "5 TỶ",
    "1.000.001 tỷ",
    "Giá thỏa thuận",
    " ",
    "",
    None,
]
AREAS = [
    *["50 m²"] * 7,
    "50,1 m²",
    "49,9 m²",
    "50,2 m²",
    "1.250 m²",
    "3 m²",
    "0 m²",
    "50m2",
    "",
    None,
]
UNIT_PRICES = [
    "100 tr/m²",
    "104 tr/m²",
    "95,238095 tr/m²",
    "0 tr/m²",
    "100 tr",
    "",
    None,
]
BEDROOMS = [
    "2 Phòng ngủ",
    "2 Phòng ngủ",
    " 3 Phòng ngủ ",
    "0 Phòng ngủ",
    "1000 Phòng ngủ",
    "5+ Phòng ngủ",
    "",
    None,
]
TOILETS = ["1 WC", "2 WC", "WC", "", None]
LOCATIONS = [
    *[f"Oanh Dược, {SAIGON}"] * 4,
    *["Oanh Dược, Hạc Tuyền"] * 4,
    f"Phường 2\xa0,Giao Trĩ,\n{HANOI}",
    f"Giao Trĩ, {to_nfd(HANOI)}",
    HANOI,
    ",",
    "",
    None,
]
INVALID_DATES = [
    "",
    None,
    "31/02/2024",
    "2024-03-08",
    "08/03/24",
    "08/03/2024 ",
    "08/03/2024\n",
    "1/1/0000",
    "٨/٣/٢٠٢٤",
]
DISTRICTS = [
    ("Oanh Dược", SAIGON),
    ("Giao Trĩ", "Hạc Tuyền"),
    ("Giao Trĩ", HANOI),
    ("Giao Trì A", SAIGON),
    ("Huyện Đằng Khanh", HANOI),
]


def _random_details(rng):
    pools = dict(
        title=TITLES,
        price=PRICES,
        area=AREAS,
        price_per_m2=UNIT_PRICES,
        bedrooms=BEDROOMS,
        toilets=TOILETS,
    )
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _listings(rng):
    day_offsets = [0, 1, 30, 31, 61, 90, 91, 200, 330, 365, 366, 395, 396, 400, 424]
    rows = []
    for i in range(700):
        name = rng.choice(STORED_FEEDS)
        day = date(2023, 1, 1) + timedelta(rng.choice(day_offsets))
        has_date = name != "only_undated" and rng.random() > 0.08
        row = dict(
            _random_details(rng),
            feed=name,
            address=rng.choice(ADDRESSES),
            date=day if has_date else None,
        )
        if rows and rng.random() < 0.2 and name != "only_undated":
            row = dict(rng.choice(rows), **rng.choice([{}, {"feed": name}]))
        loaded_at = datetime.combine(
            day + timedelta(rng.choice([0, 0, 1])), time(rng.choice([0, 23]))
        )
        rows.append(
            dict(
                row,
                id=f"{rng.choice('aBé')}{rng.randrange(10**6)}-{i}",
                loaded_at=loaded_at,
            )
        )
    return rows


def _generate_legacy_rows(rng, listings):
    authors = [
        "an",
        "AN",
        "\xa0an ",
        "Đức",
        "đức",
        "",
        " ",
        None,
        *(f"poster{i}" for i in range(14)),
    ]
    rows = [
        dict(row, author=rng.choice(authors))
        for row in rng.sample(listings, 80) + _listings(rng)[:200]
    ]
    return rows + rows[:15]


def _generate_run_pages(rng, run_date):
    """Generate the pages fetched in one run as ``{page_num: (fetched_at, cards)}``."""
    is_undated = rng.random() < 0.25
    fetched_at = datetime.combine(run_date, time(rng.choice([1, 2, 23]), 57))
    pages = {}
    for page_num in [*range(1, 8), 511, 512, 513, 2000]:
        fetched_at += timedelta(seconds=rng.choice([0, 20, 30, 30, 30.001, 60, 200]))
        cards = []
        for _ in range(rng.randint(1, 4)):
            day = run_date + timedelta(rng.choice([0] * 12 + [-1, -1, -15, -60, 1]))
            date_text = rng.choice(
                [f"{day:%d/%m/%Y}"] * 4 + [f"{day.day}/{day.month}/{day.year}"]
            )
            date_text = (
                rng.choice(INVALID_DATES)
                if is_undated or rng.random() < 0.1
                else date_text
            )
            cards.append(
                dict(
                    _random_details(rng), location=rng.choice(LOCATIONS), day=date_text
                )
            )
        if pages and rng.random() < 0.25:
            cards = next(iter(pages.values()))[1]
        if rng.random() > 0.2:
            pages[page_num] = (fetched_at, cards)
    return pages


def _generate_raw_cards(rng):
    rows = [
        dict(
            card,
            feed=name,
            run_date=run_date,
            page_num=page_num,
            card_pos=i * (1 + page_num % 2),
            fetched_at=ts,
        )
        for name in CRAWLED_FEEDS
        for run_date in RUN_DATES
        for page_num, (ts, cards) in _generate_run_pages(rng, run_date).items()
        for i, card in enumerate(cards)
    ]
    rows += rng.sample(rows, 40)
    return rng.sample(rows, len(rows))


def card_html(card):
    """Render a card in the site's markup. Empty fields are omitted, and null fields produce malformed elements."""

    def render_aria_span(classes, value):
        label = "" if value is None else f' aria-label="{escape(value)}"'
        return f'<span title="a > b" class="{classes}"{label}><i></i></span>'

    def render_field(name, value):
        text = escape(value or "")
        if name == "title":
            return f'<h3><span class="pr-title js__card-title">\n {text}<!-- note --></span></h3>'
        if name == "location":
            spans = "" if value is None else f"<SPAN>{text}</SPAN><span>map</span>"
            return f"<div class='re__card-location'>{spans}</div>"
        if name == "day":
            return "<br>" + render_aria_span(
                "re__card-published-info-published-at", value
            )
        if name in ("bedrooms", "toilets"):
            return render_aria_span(
                f"re__card-config-{name[:-1]} js__card-config-item", value
            )
        return (
            f'<span class="re__card-config-{name} js__card-config-item">{text}</span>'
        )

    inner_html = "".join(
        render_field(name, card.get(name, ""))
        for name in CARD_FIELDS
        if card.get(name, "") != ""
    )
    return f'<div class="wide re__card-info"><div class="re__card-info-content"><p>{inner_html}</b></div></div>'


def render_page_html(cards=(), labels=()):
    links = "".join(f'<a class="re__pagination-number">{label}</a>' for label in labels)
    decoys = """<script>x = '<div class="re__card-info">'</script><!-- <a class="re__pagination-number">9</a> -->"""
    return f"<!DOCTYPE html>\r\n<main>{''.join(map(card_html, cards))}</main><nav>{links}</nav>{decoys}"


def build_captures(*fetches):
    """Build capture rows in fetch order from ``(feed, day of March 2024, page, cards or None)`` tuples.

    Each card is either a full dict or a shorthand string such as "a9" (title "a", dated March 9).
    """

    def expand_card(shorthand):
        return dict(
            title=shorthand[0], location=f"A, {HANOI}", day=f"{shorthand[1:]}/03/2024"
        )

    return [
        dict(
            capture_id=i,
            feed=name,
            run_date=date(2024, 3, day),
            page_num=page_num,
            fetched_at=datetime(2024, 3, day, 0, i),
            html=cards
            and render_page_html(
                [expand_card(card) if isinstance(card, str) else card for card in cards]
            ),
        )
        for i, (name, day, page_num, cards) in enumerate(fetches)
    ]


def _generate_captures(rng):
    labels = [["1", "2", "1.030"], ["9", " <b>1</b>&#50;\xa0"], ["7"], ["8"], ["0"]]
    labels += [["3", "»"], ["1 <b>2</b>"], ["1" * 10], []]
    rows = []
    for name in CRAWLED_FEEDS:
        for run_date in RUN_DATES:
            pages = _generate_run_pages(rng, run_date)
            for page_num, (fetched_at, cards) in [
                (0, next(iter(pages.values()))),
                *pages.items(),
            ]:
                full_html = render_page_html(cards, rng.choice(labels))
                variants = [
                    None,
                    None,
                    None,
                    "",
                    render_page_html(cards[1:]),
                    full_html[: full_html.rfind(">", 0, len(full_html) // 2) + 1],
                ]
                for html in [
                    full_html,
                    *rng.sample(variants, rng.choice([0, 0, 1, 2])),
                ]:
                    offset_seconds = (
                        0
                        if html == full_html
                        else rng.choice([-600.001, -600, -5, 0, 5])
                    )
                    ts = fetched_at + timedelta(seconds=offset_seconds)
                    rows.append(
                        dict(
                            feed=name,
                            run_date=run_date,
                            page_num=page_num,
                            fetched_at=ts,
                            html=html,
                        )
                    )
    rows.append(dict(rows[0], feed="flats", html=render_page_html(labels=["3"])))
    rows.append(dict(rows[0], feed="houses", page_num=1, html=None))
    rows = [
        dict(row, capture_id=i) for i, row in enumerate(rng.sample(rows, len(rows)))
    ]
    return rows + rng.sample(rows, 25)


def format_csv_line(row):
    def format_field(value):
        text = "" if value is None else str(value).strip(" ")
        needs_quotes = any(char in text for char in ',"\n') or value == ""
        return (
            '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
            if needs_quotes
            else text
        )

    return ",".join(
        format_field(row.get(name)) for name in (*TEXT_COLUMNS, "date", "id")
    )


CSV_HEADER = ",".join((*TEXT_COLUMNS, "date", "id"))
MALFORMED_LINES = [
    "a,b",
    " ",
    "t,a,p,a,u,b,w,2024-01-01,too-many,fields",
    "t,a,p,a,u,b,w,2024-02-30,impossible-date",
    "t,a,p,a,u,b,w,2024-1-1,unpadded-date",
    't,a,p,a,u,b,w,2024-01-01,""',
    'mid"quote,"kept \\n","tail"after, lead ,\\,"\\\\",w,"",odd-but-sound',
    "t,a,p,a,u,b,w,,carriage-return\r",
]


def _generate_snapshot_files(rng, listings):
    runs = {}
    for row in listings:
        runs.setdefault(
            f"{row['feed'].replace('_', '-')} {row['loaded_at']:%Y-%m-%d}", []
        ).append(row)
    files = {}
    for folder in rng.sample(sorted(runs), 30):
        edits = [{}] * 5 + [
            {"price": "1 tỷ"},
            {"date": None, "title": "x"},
            {"id": f"lost-{rng.randrange(12)}"},
        ]
        lines = [
            CSV_HEADER,
            *(
                format_csv_line(dict(row, **rng.choice(edits)))
                for row in runs[folder] * rng.randint(1, 2)
            ),
        ]
        content = "\n".join([*lines, "", rng.choice(MALFORMED_LINES), ""])
        files[f"{folder}/part.csv"] = rng.choice(
            [*[content] * 3, content[: len(content) // 2], CSV_HEADER, ""]
        )
        if rng.random() < 0.3:
            files[
                f"{rng.choice([folder, 'copies 2024-01-01'])}/part {len(files)} (1)%20+é.csv"
            ] = content
    valid_csv = f"{CSV_HEADER}\nt,a,p,a,u,b,w,2024-01-01,misplaced\n"
    files["flats 2022-05-05/all.csv"] = "\n".join(
        [CSV_HEADER, *MALFORMED_LINES, 't,a,p,a,u,b,w,,"never closed\n']
    )
    files[f"nha-dat-ban-tp-hcm {RUN_DATES[0]}/empty.csv"] = ""
    files[f"other-name {RUN_DATES[1]}/nested/part.csv"] = valid_csv
    for path in [
        "notes.txt",
        "flats 2024-02-30/a.csv",
        "two words 2024-01-01/a.csv",
        "../flats 2024-01-01/a.csv",
    ]:
        files[path] = valid_csv
    return [dict(path=path, content=content) for path, content in files.items()]


OTHER_PAGES = [
    '<ul><li> one <a HREF=" /a?x=1&amp;y=2 "> first <b>link</b></a><a href="/b">second</a><li>two&nbsp;</ul>after',
    "<ol><li>outer<ul><li><a>no address</a></li></ul></li></ol><!-- <li>hidden</li> -->",
    "<li>a < b<script>var s = '<li>';</script><style>li {}</style><br><a href>bare</a><li/>",
    "no markup",
    "",
    None,
]


def tables(seed=7):
    rng = random.Random(seed)
    listings = _listings(rng)
    return dict(
        feeds=FEEDS,
        listings=listings,
        legacy_listings=_generate_legacy_rows(rng, listings),
        raw_cards=_generate_raw_cards(rng),
        page_snapshots=_generate_captures(rng),
        snapshot_files=_generate_snapshot_files(rng, listings),
        districts=[
            dict(district_id=i, district=name, city=city)
            for i, (name, city) in enumerate(DISTRICTS)
        ],
        pages=[dict(page_id=i, html=html) for i, html in enumerate(OTHER_PAGES * 2)],
    )
