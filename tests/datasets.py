"""Small synthetic test datasets, including malformed input lines."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tastemesh.sources.tables import SCHEMAS

Ratings = dict[tuple[int, int], float]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# A rating matrix small enough to verify by hand. Covers ties, a constant rater and every fallback.
_EXAMPLE_ROWS = {
    1: {10: 5, 20: 3, 30: 4, 40: 4.5, 50: 2, 60: 3, 70: 1, 99: 4},
    2: {10: 4, 20: 2, 30: 3, 40: 5, 50: 1},
    3: {10: 1, 20: 5, 30: 3, 40: 2},
    4: {10: 3, 20: 3, 40: 4, 60: 2},
    5: {10: 4.5, 30: 2.5, 40: 2, 50: 2},
    6: {70: 4},
    7: {10: 5, 20: 4.5, 40: 0.5},
    8: {10: 3, 99: 0.5},
}
EXAMPLE_RATINGS: Ratings = {
    (user, item): float(value)
    for user, row in _EXAMPLE_ROWS.items()
    for item, value in row.items()
}
EXAMPLE_PAIRS = [(1, 40), (1, 50), (1, 60), (1, 70), (1, 99), (7, 40), (8, 10), (8, 99)]
EXAMPLE_TRAIN = {
    pair: r for pair, r in EXAMPLE_RATINGS.items() if pair not in EXAMPLE_PAIRS
}

_EDGE_CASE_LINES = [
    "",
    "1",
    "1,2",
    ",,",
    "1;2;3",
    '"1","2","3"',
    "u12,2,3",
    "12.0,2,3",
    "１,2,3",
    "9223372036854775808,2,3",
    "1,2,NaN",
    "1,2,1e999",
    "1,2,4.5f",
    "1,2,0x1p2",
    "1,2,4\r",
    "# a remark",
    " 007 ,\t+3, 4. ",
    '1,3,.5,"unclosed',
    "-4,5,5E-1,,",
]


def random_ratings(
    seed: int, n_users: int = 40, n_items: int = 30, per_user: int = 6
) -> Ratings:
    """Generate skewed half-star ratings: most users rate item 0, and user 0 rates most items."""
    rng = random.Random(seed)
    pairs = {(0, item) for item in range(n_items) if rng.random() < 0.9}
    for user in range(1, n_users):
        offset = rng.randrange(n_items)
        rated_items = (
            (offset + rng.randrange(8)) % n_items
            for _ in range(rng.randint(1, per_user))
        )
        pairs.update((user, item) for item in rated_items)
        if rng.random() < 0.85:
            pairs.add((user, 0))
    return {pair: rng.randint(1, 10) / 2 for pair in sorted(pairs)}


def to_log_rows(ratings: Ratings) -> list[tuple]:
    """Ratings as `(seq_no, user, item, rating)` rows."""
    return [
        (seq_no, *pair, rating) for seq_no, (pair, rating) in enumerate(ratings.items())
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables with extreme ids, nulls, non-finite values, duplicates and hot keys."""
    rng = random.Random(7)
    users = [-(2**63), -5, 0, 2**40, 2**63 - 1, *range(1, 36)]
    items = [-(2**63), -3, 0, 2**33, 2**63 - 1, *range(1, 26)]

    def maybe_replace(value: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.05 else value

    def random_pair(extra_ids: Sequence[int] = ()) -> tuple:
        user = rng.choice([*users, *extra_ids])
        item = rng.choice([*items, *extra_ids])
        user, item = rng.choice([(user, item), (user, item), (7, item), (user, 2)])
        return maybe_replace(user, None), maybe_replace(item, None)

    def random_event(extra_ids: Sequence[int] = ()) -> tuple:
        user, item = random_pair(extra_ids)
        rating = 3.3 if user == 9 else rng.choice([0.5, 1.1, 2.0, 3.5, 4.0, 4.7, 5.0])
        month_boundary = datetime(2023, rng.randint(1, 4), 1, tzinfo=UTC)
        rated_at = month_boundary + timedelta(hours=rng.randint(-30, 30))
        edge_times = (None, datetime(1969, 12, 31, 23, 59, tzinfo=UTC))
        edge_ratings = (None, math.nan, math.inf, -math.inf, -1.0, 10.0)
        return (
            user,
            item,
            maybe_replace(rating, *edge_ratings),
            maybe_replace(rated_at, *edge_times),
        )

    events = [random_event() for _ in range(520)]
    fixed_pairs = [(user, item) for user in (1, 2, 3) for item in (100, 101, 102)] + [
        (4, 102),
        (7, 103),
    ]
    events += [(*pair, 4.0, None) for pair in fixed_pairs]
    log = [(3 * i - 100, *row) for i, row in enumerate(events)]
    new_ratings = [
        (i, *random_event(extra_ids=[500, 501]), 1 + i % 3) for i in range(80)
    ]
    scores = [-0.4, 0.0, 0.25, 0.5, 0.5, 0.9, 1.5]
    tables = {
        "ratings": rng.sample(log, len(log)),
        "new_ratings": new_ratings + new_ratings[::9],
        "test_pairs": [random_pair(extra_ids=[900]) for _ in range(110)]
        + [(1, 100), (7, 103)],
        "user_pairs": [
            (random_pair()[0], random_pair(extra_ids=[900])[0]) for _ in range(70)
        ],
        "stored_similarities": [
            (
                i,
                random_pair()[1],
                random_pair([900])[1],
                maybe_replace(rng.choice(scores), None, math.nan, math.inf),
            )
            for i in range(420)
        ],
    }
    text_tables = {
        "rating_lines": ("user,item,rating", [row[1:4] for row in log]),
        "pair_lines": ("user,item", tables["test_pairs"]),
        "similarity_lines": (
            "1, 2, 0.5",
            [row[1:] for row in tables["stored_similarities"]],
        ),
    }
    for name, (first_line, rows) in text_tables.items():
        body = [
            first_line,
            *_EDGE_CASE_LINES,
            *(",".join(map(str, row)) for row in rows),
        ]
        lines = [first_line, *rng.sample(body, len(body))]
        tables[name] = [
            (5 + 2 * i, f"part {2 - i % 3}.txt", line) for i, line in enumerate(lines)
        ]
    return tables


def write_part(data_dir: Path, table: str, part: int, rows: Sequence[tuple]) -> None:
    """Write one Parquet part file to `table` under `data_dir`."""
    fields = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"part-{part}.parquet"
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table as two Parquet part files. Tables missing from `tables` are empty."""
    for table in SCHEMAS:
        for part in range(2):
            write_part(data_dir, table, part, tables.get(table, [])[part::2])
    return str(data_dir)
