"""Edge-case rows for every table. All rows, including the malformed records, are synthetic test data."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from larder.schema import NUMERIC_FIELDS

Choices = dict[str, list]

START = datetime(2024, 3, 1, tzinfo=UTC)
TIMES = [
    START + timedelta(hours=hours, microseconds=micros)
    for hours in (0, 1, 24, 900)
    for micros in (-1, 0)
]
CODES = [
    "0",
    "000",
    "7",
    "007",
    "7.5",
    "abc",
    "Zebra",
    "é1",
    "￮",
    "🍋",
    "9" * 25,
    "0" + "9" * 25,
]
CODES += [f"55{number:03d}" for number in range(150)]
RAW_CODES = [
    None,
    "",
    " nan ",
    "NaN",
    "7",
    "7.0",
    " 007\t",
    "8.0.0",
    "8.0",
    "10.05",
    ".0",
    "code",
    "new",
    "new",
]
RAW_NUMBERS = [
    None,
    "",
    " ",
    "nan",
    "NaN",
    "inf",
    "5",
    "5.",
    ".5",
    "-2.5E1",
    "+3",
    " 7\t",
    "1e999",
    "1,5",
    "3 g",
]
RAW_NUMBERS += ["1.2.3", "5d", "0x10", "٣", "0", "335", "336", "81", "4.5"]
RAW_BOUNDS = [None] * 12 + ["0", " 5.", "1,5", "1e999"]
GRADES = [
    None,
    "",
    " ",
    "a",
    "a",
    "A",
    "b",
    "B",
    "c",
    "d",
    "e",
    " a",
    "unknown",
    "UNKNOWN",
    "not-applicable",
]
LONG_TEXT = "water, " * 1_500 + "saffron"
DUPLICATE_TEXT = "Tomato, basil, olive oil"

TEXT_FIELDS: Choices = {
    "product_name": [
        None,
        "",
        " ",
        "nan",
        "Tomato soup",
        "ORGANIC fresh Glass",
        'The "best", \\ ever ',
        "a\tb\r\nc",
        "#1",
    ],
    "ingredients_text": [
        None,
        "",
        " \t",
        DUPLICATE_TEXT,
        DUPLICATE_TEXT,
        DUPLICATE_TEXT,
        LONG_TEXT,
        "graham\x0bflour\fMILK",
        "mi1lk, pea-nuts",
        "Sugar (12%), cocoa 30%; x. Salt",
        "milk (3.5%) (a (b%) c)",
        "Crème brûlée crème",
        "حليب سكر",
        "the of",
    ],
    "categories": [
        None,
        "",
        " ,Snacks,, Bio ,",
        "Plant-based foods, Soups",
        "100% a.*",
    ],
    "main_category": [
        None,
        "",
        " ",
        "en:soups",
        "en:soups",
        "en:soups",
        "EN:Soups",
        " en:soups",
    ],
    "brands": [None, "", "\t", "nan", "Eco, Natural", "Acme", "Acme", "acme "],
    "nutriscore_grade": GRADES,
    "packaging": [None, "", " ", "Glass", "Cardboard, recyclable", "PVC,plastic"],
    "image_url": [None, "", "https://example.org/1.jpg"],
    "allergens": [None, "", "en:milk", "Peanuts, shellfish", "sulphites"],
}
STORED_FIELDS: Choices = TEXT_FIELDS | {
    "countries_tags": [
        None,
        [],
        [None],
        [""],
        ["en:france"],
        ["EN:FRANCE", None, "en:france"],
        ["en:spain", "en:france"],
        ["en:italy"],
    ],
    "countries": [None, "France", "United States"],
    "barcode": [None, "7", "case", "case"],
    "legacy_id": [None, "case", "P-1"],
    "nova_group": [None, "", "unknown", "4"],
    "updated_at": TIMES,
    **dict.fromkeys(
        NUMERIC_FIELDS,
        [
            None,
            math.nan,
            math.inf,
            -math.inf,
            -1.0,
            0.0,
            0.3,
            4.0,
            5.0,
            5.0,
            6.0,
            100.0,
        ],
    ),
}
RAW_FIELDS: Choices = TEXT_FIELDS | {
    "code": RAW_CODES,
    "countries_tags": [None, "nan", ",", " EN:France ,, en:spain", "en:united-states"],
    **dict.fromkeys(
        [*NUMERIC_FIELDS, "fruits_vegetables_100g", "last_modified_t"], RAW_NUMBERS
    ),
    "categories_en": TEXT_FIELDS["categories"],
    "ingredients_text_en": TEXT_FIELDS["ingredients_text"],
}
REQUEST_FIELDS: Choices = {
    "country": [
        None,
        " ",
        "france",
        "france",
        " FRANCE\t",
        "en:",
        "en:spain",
        "United States",
        "spain,en",
        "atlantis",
    ],
    "grades": [None] * 4 + [[], [None, " "], ["A", "b", "b"], ["unknown", " c"]],
    "min_grade": [None] * 4 + ["", "B", " c ", "E", "best"],
    "exclude_allergens": [None] * 3
    + [[], [None, ""], [" Milk"], ["nuts", "gluten"], ["lupin"]],
    "packaging_preference": [None] * 7
    + [" ", " GLASS", "recyclable", "minimal", "Recyclable"],
    "max_results": [None, None, -1, 0, 1, 3, 40],
    "requested_at": TIMES,
}
SEARCH_FIELDS: Choices = REQUEST_FIELDS | {
    "query_text": [
        None,
        "",
        " ",
        "the",
        "a",
        "a.*",
        "100%",
        " TOMATO ",
        "tomato soup",
        "basil\tbasil  oil",
        "saffron",
        "crème",
        "حليب",
        "sugar salt milk water cocoa flour organic",
        "soupacme",
        "nothing-matches",
    ],
    "category": [None] * 5 + [" ", "soups", "en:soups", " EN:Soups", "snack"],
    "brand": [None] * 8 + ["", " ACME", "o, n"],
    "grade": [None] * 8 + [" ", "a", " A ", "unknown"],
    **dict.fromkeys(
        ["max_energy", "min_proteins", "max_sugars", "max_fat"], RAW_BOUNDS
    ),
}
RECIPE_FIELDS: Choices = REQUEST_FIELDS | {
    "ingredients": [
        None,
        [],
        [None, " "],
        ["tomato"],
        ["Tomato ", "tomato", "saffron"],
        ["olive oil", "basil", "milk"],
        ["a", ","],
        ["sugar", "salt", "milk", "water", "cocoa", "flour"],
        ["CRÈME"],
        ["unobtainium"],
    ],
    "recipe_description": [
        None,
        "",
        "Mix, heat, serve",
        "tomato  tomato\nSOUP",
        "150g sautéed basil_leaf with the oil",
        "one two three four five six seven eight nine ten sugar salt a b c d e f g h organic",
    ],
    "diets": [None] * 3
    + [[None, "paleo"], ["Vegan"], [" gluten-free", "dairy_free"], ["vegetarian"]],
}
RECORDS = [
    "",
    ",",
    "code,product_name",
    '"code"',
    "r1,Name",
    "r1,Again",
    ' r2.0 ,"A ""b"", c\nd",,,,,"x, ,y,"',
    '"r3',
    'r4,a"b',
    'r5,"a"b',
    "r6" + "," * 21,
    "r7" + "," * 22,
    "r8,back\\slash\\",
    "007,Stored",
    "nan,Keyless",
    '""',
    'r4,""""',
    "r9" + "," * 11 + "1e2,A,1e999,.5,-0,3 g",
    'r10,"' + '""' * 20_000 + '"',
    "r11,line\nbreak",
]
IDENTIFIERS = [
    None,
    "",
    "0",
    "00.",
    "7",
    " 07.00 ",
    "7.5",
    "7.50",
    "abc",
    "ABC",
    "case",
    "P-1",
    "9" * 25 + ".0",
    "٧",
]


def _sample_rows(rng: random.Random, choices: Choices, count: int) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[dict]]:
    non_empty_fields = {
        name: [value for value in values if value]
        for name, values in RAW_FIELDS.items()
    }
    basket_codes = [
        [],
        None,
        [None, "7"],
        ["7", "7"],
        ["7"],
        ["gone", "gone"],
        *(rng.sample(CODES, n) for n in range(2, 20)),
    ]
    strategies = [
        None,
        "",
        "similarity",
        "category",
        "Category",
        "nutritional",
        "nutritional",
        "hybrid",
    ]
    allergen_check_fields = {
        "code": [None, *CODES[:20]],
        "allergen": [None, "milk", "Milk", "nuts"],
        "verdict": [None, "1", "YES", "no"],
        "checked_at": TIMES,
    }
    recommendation_fields = REQUEST_FIELDS | {
        "product_code": [None, "7.0", *CODES],
        "strategy": strategies,
    }
    return {
        "products": [
            {**row, "code": code, "object_id": f"{index:024x}", "created_at": START}
            for index, (code, row) in enumerate(
                zip(CODES, _sample_rows(rng, STORED_FIELDS, len(CODES)))
            )
        ],
        "product_dump": (
            _sample_rows(rng, RAW_FIELDS, 60) + _sample_rows(rng, non_empty_fields, 60)
        )
        * 2,
        "product_feed": _sample_rows(rng, RAW_FIELDS | {"sent_at": [None, *TIMES]}, 80),
        "load_records": [
            {
                "file_name": f"odd_{index % 2}.csv",
                "arrived_at": START,
                "raw_record": record,
            }
            for index, record in enumerate(RECORDS)
        ],
        "allergen_checks": _sample_rows(rng, allergen_check_fields, 80),
        "search_requests": _sample_rows(rng, SEARCH_FIELDS, 150),
        "recipe_requests": _sample_rows(rng, RECIPE_FIELDS, 150),
        "recommend_requests": _sample_rows(rng, recommendation_fields, 80),
        "product_lookups": _sample_rows(
            rng, {"product_ref": [*IDENTIFIERS, f"{3:024x}"], "requested_at": TIMES}, 80
        ),
        "baskets": [
            {"product_codes": codes, "requested_at": START} for codes in basket_codes
        ],
        "stop_words": [],
        "phrase_requests": _sample_rows(rng, SEARCH_FIELDS, 20),
    }


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables with edge-case rows appended. In ID-keyed tables, repeat one row to simulate data skew."""
    for name, rows in _generate_edge_case_rows(random.Random(7)).items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        key_col = table.schema.names[0]
        if key_col.endswith("_id"):
            rows = [
                {**row, key_col: 10**6 + index}
                for index, row in enumerate(rows + rows[4:5] * (len(rows) // 2))
            ]
        if key_col in ("feed_id", "lookup_id"):
            rows += rows[::3]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )


def write_truncated_tables(
    source_dir: Path, target_dir: Path, default: int | None = None, **row_limits: int
) -> None:
    """Copy each table, truncated to its entry in ``row_limits`` or to ``default`` rows (``None`` keeps all rows)."""
    for path in source_dir.glob("*.parquet"):
        pq.write_table(
            pq.read_table(path).slice(0, row_limits.get(path.stem, default)),
            target_dir / path.name,
        )
