"""Brute-force reference implementations of logic SQL cannot express: HTML parsing, CSV parsing and sequential loads."""

import re
from datetime import date
from functools import cache
from html.parser import HTMLParser
from itertools import takewhile
from pathlib import Path

from estateflow.operators.markup import VOID_TAGS, Field, Selector
from estateflow.schemas import (
    CARD_FIELDS,
    LISTING_COLUMNS,
    PAGE_KEY,
    RUN_KEY,
    TEXT_COLUMNS,
)
from tests.support import group_rows, get_row_key, select_fields, table_rows

# The site's selectors are deliberately redefined here so that tests catch mistakes in the library's selectors.
CARD = Selector(None, "re__card-info")
PAGE_LINK = Selector(None, "re__pagination-number")
DETAILS = dict(
    price="price",
    area="area",
    price_per_m2="price_per_m2",
    bedrooms="bedroom",
    toilets="toilet",
)
CARD_LAYOUT = {
    "title": Field((Selector("span", "pr-title js__card-title"),)),
    "location": Field((Selector("div", "re__card-location"), Selector("span"))),
    **{
        name: Field(
            (Selector(None, f"re__card-config-{suffix} js__card-config-item"),),
            "aria-label" if name in ("bedrooms", "toilets") else None,
        )
        for name, suffix in DETAILS.items()
    },
    "day": Field(
        (Selector("span", "re__card-published-info-published-at"),), "aria-label"
    ),
}


class Element:
    def __init__(self, tag, attributes):
        self.tag, self.children = tag, []
        self.attributes = {name: value or "" for name, value in attributes}

    def texts(self):
        for child in self.children if self.tag not in ("script", "style") else []:
            yield from [child] if isinstance(child, str) else child.texts()

    def select(self, selector):
        for child in self.children:
            if isinstance(child, Element):
                classes = child.attributes.get("class", "").split()
                matches_class = selector.classes in ("", " ".join(classes), *classes)
                matches_class |= selector.among_others and all(
                    name in classes for name in selector.classes.split()
                )
                if matches_class and selector.tag in (None, child.tag):
                    yield child
                yield from child.select(selector)

    def value(self, field):
        element = self
        for depth, selector in enumerate(field.path):
            if (element := next(element.select(selector), None)) is None:
                return None if depth else ""
        if field.attribute:
            return element.attributes.get(field.attribute)
        return "".join(
            text.strip() if field.strip else text for text in element.texts()
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element(None, [])]
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        element, self.in_text = Element(tag, attrs), False
        self.open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        self.in_text = False
        if depths := [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]:
            del self.open[depths[-1] :]

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        children = self.open[-1].children
        children.append(children.pop() + data if self.in_text else data)
        self.in_text = True


def extract_records(html, record_selector, fields):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return [
        {name: el.value(field) for name, field in fields.items()}
        for el in builder.open[0].select(record_selector)
    ]


def parse_date(text, pattern):
    match = re.fullmatch(pattern, text or "", re.ASCII)
    try:
        return match and date(int(match["y"]), int(match["m"]), int(match["d"]))
    except ValueError:
        return None


def parse_iso_date(text):
    return parse_date(text, r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)")


def get_latest_captures(data_dir):
    successful_captures = [
        row for row in table_rows(data_dir, "page_snapshots") if row["html"] is not None
    ]
    pages = group_rows(successful_captures, *PAGE_KEY).values()
    return [
        max(captures, key=lambda row: (row["fetched_at"], row["capture_id"]))
        for captures in pages
    ]


@cache
def captured_cards(data_dir):
    """Parse all cards from the latest capture of each result page and add the fields derived during a load."""
    cards = []
    for page in get_latest_captures(data_dir):
        for pos, card in enumerate(
            extract_records(page["html"], CARD, CARD_LAYOUT) if page["page_num"] else []
        ):
            location_parts = [
                part.strip() for part in (card["location"] or "").split(",")
            ]
            posted_date = parse_date(
                card["day"], r"(?P<d>\d\d?)/(?P<m>\d\d?)/(?P<y>\d{4})"
            )
            is_malformed = None in get_row_key(card, CARD_FIELDS)
            errors = {
                "location_without_span": card["location"] is None,
                "missing_aria_label": is_malformed,
                "bad_date": not posted_date,
            }
            in_main_city = location_parts[-1] in ("Hà Nội", "Hồ Chí Minh")
            card.update(
                select_fields(page, *PAGE_KEY, "capture_id", "fetched_at"),
                card_pos=pos,
                lane=(page["page_num"] - 1) % 2,
                address=location_parts[0],
                date=posted_date,
                reject_reason=next(filter(errors.get, errors), None),
                rejects_first_load=is_malformed,
                is_stop=not any(errors.values())
                and posted_date != page["run_date"]
                and in_main_city,
            )
            cards.append(card)
    return sorted(cards, key=lambda card: get_row_key(card, [*PAGE_KEY, "card_pos"]))


def select_initial_load_cards(cards):
    return [card for card in cards if not card["rejects_first_load"]]


def select_incremental_load_cards(cards):
    lanes = group_rows(
        [card for card in cards if not card["reject_reason"]], *RUN_KEY, "lane"
    ).values()
    return [
        card
        for lane in lanes
        for card in takewhile(lambda row: not row["is_stop"], lane)
    ]


def load_all_feeds(data_dir):
    """Replay all loads and return the appended cards and a per-run initial-load flag."""
    configured_feeds = {row["feed"] for row in table_rows(data_dir, "feeds")}
    dated_feeds = {
        row["feed"] for row in table_rows(data_dir, "listings") if row["date"]
    }
    appended, is_initial = [], {}
    for (feed, run_date), cards in group_rows(
        captured_cards(data_dir), *RUN_KEY
    ).items():
        if feed in configured_feeds:
            is_initial[feed, run_date] = feed not in dated_feeds
            selected = (
                select_incremental_load_cards(cards)
                if feed in dated_feeds
                else select_initial_load_cards(cards)
            )
            appended += [
                dict(card, is_initial=feed not in dated_feeds) for card in selected
            ]
            dated_feeds |= {feed for card in selected if card["date"]}
    return appended, is_initial


def get_earliest_captures(data_dir):
    pages = group_rows(table_rows(data_dir, "page_snapshots"), *PAGE_KEY).values()
    return [
        min(captures, key=lambda row: (row["fetched_at"], row["capture_id"]))
        for captures in pages
    ]


def diff_loads(old_dir, new_dir):
    """Return the cards added, replaced or removed between the loads of two datasets, matched on page and position."""
    key_cols = [*PAGE_KEY, "card_pos"]
    old, new = (
        {
            get_row_key(card, key_cols): select_fields(
                card, *key_cols, *LISTING_COLUMNS[:-1]
            )
            for card in load_all_feeds(data_dir)[0]
        }
        for data_dir in (old_dir, new_dir)
    )
    return [
        dict(
            row,
            change=(
                "added" if key not in old else "replaced" if key in new else "removed"
            ),
        )
        for key, row in (old | new).items()
        if old.get(key) != new.get(key)
    ]


def get_page_totals(data_dir):
    totals = {}
    for page in get_latest_captures(data_dir):
        if page["page_num"] == 0:
            links = extract_records(
                page["html"], PAGE_LINK, {"label": Field(strip=False)}
            )
            digits = links[-1]["label"].replace(".", "").strip() if links else ""
            totals[get_row_key(page, RUN_KEY)] = (
                int(digits) if re.fullmatch("[0-9]{1,9}", digits) else None
            )
    return totals


def parse_csv(content):
    """Yield each CSV record as a list of fields, or None if it has an unterminated quote."""
    fields = [""]
    last_char = ""
    in_quotes = False
    at_field_start = True
    pos = 0
    while pos < len(content):
        char, pos = content[pos], pos + 1
        was_at_field_start = at_field_start
        at_field_start = False
        if in_quotes and char == "\\" and content[pos : pos + 1] in ('"', "\\"):
            fields[-1], pos = fields[-1] + content[pos], pos + 1
        elif char == '"' and (in_quotes or was_at_field_start):
            in_quotes = not in_quotes
        elif char == "," and not in_quotes:
            fields, at_field_start = [*fields, ""], True
        elif char == "\n" and not in_quotes:
            if last_char:
                yield fields
            fields, last_char, at_field_start = [""], "", True
            continue
        else:
            fields[-1] += char
        last_char = char
    if last_char:
        yield None if in_quotes else fields


def parse_snapshot_path(path):
    match = re.fullmatch(r"([^ /]+) ([^ /]+)/[^/]+", path)
    return (
        (match[1].replace("-", "_"), parse_iso_date(match[2]))
        if match and parse_iso_date(match[2])
        else None
    )


def parse_snapshot_records(files):
    rows = []
    for file in files:
        run_key = parse_snapshot_path(file["path"])
        for fields in list(parse_csv(file["content"]))[1:] if run_key else []:
            listing = dict.fromkeys(LISTING_COLUMNS)
            if len(fields or []) != 9:
                reason = "field_count"
            elif fields[7] and not parse_iso_date(fields[7]):
                reason = "bad_date"
            elif not fields[8]:
                reason = "missing_id"
            else:
                reason = None
                listing = dict(
                    zip(LISTING_COLUMNS, fields), date=parse_iso_date(fields[7])
                )
            rows.append(
                dict(
                    listing,
                    path=file["path"],
                    feed=run_key[0],
                    run_date=run_key[1],
                    reject_reason=reason,
                )
            )
    return rows


def deduplicate_records_by_id(files):
    valid_rows = [
        row for row in parse_snapshot_records(files) if not row["reject_reason"]
    ]
    ranked = sorted(
        valid_rows,
        key=lambda row: (
            *get_row_key(row, ["path", *TEXT_COLUMNS]),
            row["date"] or date.min,
        ),
    )
    return {
        row["id"]: select_fields(row, *RUN_KEY, *LISTING_COLUMNS)
        for row in reversed(ranked)
    }


def read_snapshot_listings(snapshot_dir):
    """Read the listing records from all snapshot CSV files under ``snapshot_dir``."""
    contents = [
        path.read_bytes().decode() for path in Path(snapshot_dir).glob("*/*.csv")
    ]
    files = [dict(path="any 2024-01-01/file", content=content) for content in contents]
    return [
        select_fields(row, *LISTING_COLUMNS) for row in parse_snapshot_records(files)
    ]
