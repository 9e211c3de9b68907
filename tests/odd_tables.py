"""Small versions of all input tables, populated with edge-case rows.

All names, articles and feed lines are synthetic, and the malformed values are intentional.
"""

from __future__ import annotations

import math
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from namesieve.sources.inputs import INPUT_SCHEMAS
from tests.support import make_arrow_table, article, make_feed_line

at = datetime.fromisoformat

_GUEST_NAMES = [f"Guest {1000 + number}" for number in range(60)]

_DUPLICATE_ARTICLE = article(
    "20250930120000-1",
    "2025-09-30",
    "Marko Velten,10;Marko Velten,250;Li Wen,40;",
    "Norvik Shipping,77;Quiet Bakery",
    dt=at("2025-09-30 11:00"),
    source_name="alpha.example",
    url="https://alpha.example/1",
    avg_tone=-2.5,
    themes="FRAUD;FRAUD;PORTS;",
    locations="1#Alba#xa#XA;4#Bruma#XB;broken;2#Nowhere##",
    text_stub="MARKO Velten. Marko\tVelten met Norvik Shipping Group & Mirko Veltens.",
)

NEWS = [
    _DUPLICATE_ARTICLE,
    _DUPLICATE_ARTICLE,
    {
        **_DUPLICATE_ARTICLE,
        "persons": "Marco Velten",
        "avg_tone": math.nan,
        "locations": "1#Cora#XC",
    },
    {**_DUPLICATE_ARTICLE, "persons": None, "orgs": "Marko Velten"},
    {**_DUPLICATE_ARTICLE, "persons": "Marko Velten", "orgs": None},
    article(
        "20250929110000-2",
        "2025-09-29",
        "MARCO  VELTEN,5;\xa0Marko Velten ;Marko\nVelten,3;Velten, Marko,9;Marko\xa0Velten",
        "Quiet Bakery,1;Stone & River,30;Bank of Norvik;Tarvel",
        dt=at("2025-09-29 11:00"),
        source_name="ALPHA.example",
        url="",
        avg_tone=math.inf,
        themes=" PORTS;ARMS",
        text_stub="norvik star norvik shipping",
    ),
    article(
        "20250930000000-T3",
        "2025-09-28",
        "Marko Velten;Jürgen Möller;Ju\N{COMBINING DIAERESIS}rgen Moller;Анна Дорш",
        ";,9;Norvik Shipping Group",
        dt=at("2025-09-28 10:59:59.999999"),
        avg_tone=0.0,
    ),
    article(
        "20250702000000-4",
        "2025-07-02",
        "Anna-Lena Dorsch,3",
        "",
        source_name="beta.example",
    ),
    article(
        "20250701000000-5", "2025-07-01", "Marko Velten,1;Gone Already", "Olsen Freight"
    ),
    article(
        "20250915000000-6",
        "2025-07-20",
        "Petra Lindqvist;Mirko Veltens",
        "Olsen Freight",
    ),
    article(
        "20251301000000-7", "2025-10-05", "Marko Velten", dt=at("2025-10-05 00:00")
    ),
    article("no-date", None, "Marko Velten", text_stub="Marko Velten"),
    article(
        "nameless", "2025-08-10", " ; ", None, text_stub="", locations="", themes=""
    ),
    *(
        article(
            f"2025081{day}000000-8",
            f"2025-08-1{day}",
            "Mirko Velten;" * day,
            "Olsen Freight",
        )
        for day in (0, 1, 2, 5, 6)
    ),
    *(
        article(f"chain-a{n}", "2025-09-10", "Quiet Bakery;Second Cousin")
        for n in range(2)
    ),
    *(
        article(f"chain-b{n}", "2025-09-11", "Second Cousin;Guest 1030")
        for n in range(3)
    ),
    *(
        article(f"apart-{n}", "2025-09-12", "Lone Couple;Lone Partner")
        for n in range(2)
    ),
    article("guest-list-1", "2025-09-13", ";".join(_GUEST_NAMES[:45]), "Norvik Star"),
    article("guest-list-2", "2025-09-14", ";".join(_GUEST_NAMES[22:]), "Norvik Star"),
]

WATCHLIST = [
    (
        "W1",
        "Person",
        "Marko Velten",
        "MARKO VELTEN|Velten, Marko;Marko Velten",
        "P1; P1;P2",
        "a",
    ),
    ("W1", None, "Marko Velten", None, None, "b"),
    ("W2", "Organization", "Norvik Shipping", None, "P2", "a"),
    ("W2", "Organization", "Norvik Shipping", None, "P2", "a"),
    ("W3", "Person", "Anna-Lena Dorsch", " ;Анна Дорш|\xa0", "P1;;p3", "b"),
    ("W4", "Vessel", "Norvik Star", "Norvik Shipping|Norvik Shipping Group", "", "b"),
    ("W5", "Person", "Mirko Velten", "", "P3", "b"),
    ("W6", "Person", None, "Jürgen Möller;Li Wen", "P3", None),
    (
        "W7",
        "Company",
        " ",
        "Stone & River;Bank of Norvik;Tarvel;Norvik Star",
        None,
        "a",
    ),
]

_ADD_CHANGE = (
    3,
    at("2025-08-11 00:00"),
    "add",
    "W8",
    "Company",
    "Olsen Freight",
    "Li Wen",
    "P4",
    "a",
)

CHANGES = [
    (2, at("2025-08-11 09:00"), "remove", "W5"),
    (
        1,
        at("2025-08-11 09:00"),
        "modify",
        "W5",
        "Person",
        "Mirko Veltens",
        None,
        "P3",
        "b",
    ),
    _ADD_CHANGE,
    _ADD_CHANGE,
    (
        5,
        at("2025-08-15 23:00"),
        "add",
        "W5",
        "Person",
        "Mirko Velten",
        "Marco Velten",
        None,
        "b",
    ),
    (4, at("2025-08-16 00:00"), "remove", "W8"),
    (6, at("2025-09-01 12:00"), "remove", "unknown"),
    (
        7,
        at("2025-09-02 12:00"),
        "REMOVE",
        "W9",
        None,
        None,
        "Petra Lindqvist;Mirko Velten",
    ),
    (8, at("2025-09-29 12:00"), "remove", "W2"),
]

NEWS_LINES = [
    make_feed_line(
        "20250930120000-1", "2025-09-01", persons="Moved Date", avg_tone="-1.50"
    ),
    make_feed_line(
        "20250930120000-1", "2025-09-02", dt="20250309023000", text_stub=' "quoted" '
    ),
    make_feed_line("20250929110000-2", ""),
    make_feed_line("20250702000000-4", "2025-10-02"),
    make_feed_line("20250701000000-5", "2025-10-02"),
    make_feed_line("new", "2025-07-04"),
    make_feed_line("newer", avg_tone="7"),
    make_feed_line("newer", avg_tone="NaN"),
    make_feed_line("bad", "2025-02-30"),
    make_feed_line("bad", dt="20251001250000"),
    make_feed_line("  "),
    make_feed_line("gkgrecordid", "d"),
    make_feed_line() + "\textra",
    "cut\tshort",
    "",
]

LIST_LINES = [
    ("csv", 'L1,Person,"Velten, Marko","Marko ""Ace""; ",P1'),
    ("csv", 'L1, Person ,"",,'),
    ("csv", "id,schema,name,aliases,program_ids"),
    ("csv", " ,Person,No Id,,"),
    ("csv", 'L2,Person,"Cut short'),
    ("csv", "L3,Person,Too Wide,,P1,note"),
    ("csv", ""),
    (
        "json",
        '{"id": "L4", "name": "", "aliases": ["A", null, "B"], "program_ids": [], "x": 1}',
    ),
    ("json", '{"id": "id"}'),
    ("json", '{"id": null, "name": "No Id"}'),
    ("json", '{"id": "L5", "name": "Cut'),
    ("json", "Service unavailable"),
    ("json", "[]"),
    ("xml", "L6,Person,Other Format,,"),
]


def _padded_vector(*values: float | None, length: int = 64) -> list:
    return [*values, *[0.0] * (length - len(values))]


NAME_VECTORS = [
    ("marko velten", _padded_vector(1, 0.1)),
    ("marko velten", _padded_vector(1, 0.05)),
    ("marko velten", _padded_vector(1, 0.05)),
    ("marko velten", _padded_vector(-1, math.nan)),
    ("marco velten", _padded_vector(15, 8)),
    ("norvik shipping group", _padded_vector(0, 0, 12, -5)),
    ("quiet bakery", _padded_vector(-1, 0, 0, 0, 1)),
    ("not in lexicon", _padded_vector(0, 0, 3, 4)),
    ("norvik shipping", None),
    ("norvik shipping", []),
    ("mirko velten", _padded_vector(1, length=48)),
    ("olsen freight", _padded_vector(0.0, -0.0)),
    ("olsen freight", _padded_vector(1, None)),
    ("olsen freight", _padded_vector(-math.inf)),
]

TEXT_VECTORS = [
    ("marko velten", _padded_vector(1)),
    ("velten marko", _padded_vector(24, 7)),
    ("mirko velten", _padded_vector(12, -5)),
    ("norvik shipping", _padded_vector(0, 0, 1)),
    ("norvik star", _padded_vector(0, 0, 3, 4)),
    ("annalena dorsch", _padded_vector(math.nan)),
    ("li wen", None),
    (" ", _padded_vector(0, 0, 0, 0, 2)),
    ("", []),
    ("delisted party", _padded_vector(1, 1)),
]

LEXICON = [
    "marko velten",
    "marko velten",
    "norvik shipping",
    "olsen freight",
    "Old Näme",
    " ",
    "",
]

LOOKUPS = [
    ("2025-09-22 23:59", " MARKO VELTEN\xa0"),
    ("2025-09-28 00:00", "Marko  Velten."),
    ("2025-09-30 08:00", "Marko Velten"),
    ("2025-06-25 08:00", "Anna-Lena Dorsch"),
    ("2025-08-09 08:00", "Olsen Freight"),
    ("2025-09-01 08:00", "Li Wen"),
    ("2025-09-01 08:00", "Norvik Shiping"),
    ("2025-09-01 08:00", "Анна Дорш"),
    ("2025-09-01 08:00", "word " * 2000),
    ("2025-09-01 08:00", ""),
    ("2025-09-01 08:00", None),
]

REVIEWS = [
    ("2025-08-01", "Marko Velten", "person", "W1", True),
    ("2025-08-02", "Marko Velten", "person", "W1", False),
    ("2025-08-03", "Marco Velten", "person", "W1", True),
    ("2025-08-04", "Norvik Stars", None, "W2", False),
    ("2025-09-01", "Анна Дорш", "person", "W3", True),
    ("2025-09-02", "Marko Velten", "org", "unknown", False),
    ("2025-09-03", "", "org", "W7", None),
]

TABLES = {
    "news_articles": NEWS,
    "watchlist": WATCHLIST,
    "watchlist_changes": CHANGES,
    "news_feed_lines": [
        (100 - n, f"{n // 2}.tsv", datetime(2025, 10, 1, n // 2), line)
        for n, line in enumerate(NEWS_LINES)
    ],
    "watchlist_feed_lines": [
        (n, "a", fmt, date(2025, 6, 2), line)
        for n, (fmt, line) in enumerate(LIST_LINES)
    ],
    "entity_lexicon": [(name,) for name in LEXICON],
    "entity_embeddings": [(name, name, vector) for name, vector in NAME_VECTORS],
    "watchlist_vectors": TEXT_VECTORS,
    "lookup_requests": [
        (n, at(time), None, name) for n, (time, name) in enumerate(LOOKUPS)
    ],
    "match_reviews": [(n, at(time), *rest) for n, (time, *rest) in enumerate(REVIEWS)],
}


def write(output_dir: Path, tables: dict[str, list] = TABLES) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
