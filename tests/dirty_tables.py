"""Small, randomly generated input tables that cover the edge cases the schemas allow.

One hot key accounts for a third of each table. Values collide often, ids reach both ends of the 64-bit range,
nullable columns contain nulls, rows are duplicated, and rows of the same ballot have conflicting metadata.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import MAX_LONG, MIN_LONG, make_arrow_table, at

EDGE_CASE_NUMBERS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -1.5,
    0.0,
    0.0,
    0.0,
]
VOTERS = ["ann", "Ann", "ann ", "bo", "çelik", "dev", "えり", "fay", None]
LINES_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"
EDGE_CASE_TOKENS = [
    "007",
    "+3",
    "-0",
    "1.0",
    ".5",
    "7.",
    "+1E2",
    "1e999",
    "NaN",
    "1.5f",
    "2,5",
    "٣",
    "9" * 19,
    "4 5",
    "6 ",
]


def make_tables(seed: int, size: int = 240) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    vertex_ids = [MIN_LONG, MAX_LONG, -5, 2**53 + 1, *range(size // 3)] if size else []

    def maybe_null(value, null_rate=0.05):
        return None if rng.random() < null_rate else value

    def skewed_choice(values):
        return 1 if rng.random() < 1 / 3 else rng.choice(values)

    def random_double():
        return (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.25
            else rng.randint(1, 80) / 8
        )

    def random_long():
        return rng.choice([-1, 0, 1, 2, 3, 2**60, 2**60 + 1, MIN_LONG, MAX_LONG])

    def make_rows(make_row, count=size):
        rows = [make_row(i) for i in range(count)]
        rows += rng.sample(rows, count // 10)
        rng.shuffle(rows)
        return rows

    def make_timestamps():
        opened_at, deadline = rng.choice(
            [(0, 4)] * 5 + [(1, 4), (0, 6.000001), (0, 10**7)]
        )
        return (
            maybe_null(
                at(rng.choice([-1, 0, 0.999999, 1, 1.5, 2, 2, 3, 3.999999, 4, 9000]))
            ),
            at(opened_at),
            at(deadline),
        )

    def make_ballot_key():
        decree_id = skewed_choice(range(size // 20))
        return decree_id, (
            1 if decree_id == 1 and rng.random() < 0.7 else rng.randint(1, 2)
        )

    def random_n_voters(decree_id):
        return rng.choice([1 + decree_id % 4] * 9 + [4])

    def make_reply(_):
        key = make_ballot_key()
        proposer = rng.choice([1, 1, 2**31 - 1])
        return (
            *key,
            proposer,
            rng.choice(VOTERS),
            random_n_voters(key[0]),
            maybe_null(random_long(), 0.3),
            maybe_null(random_long(), 0.3),
            *make_timestamps(),
        )

    def make_vote(_):
        key = make_ballot_key()
        received_at = at(
            rng.choice([1, 2, 3, 3, 4, 300, 603.999999, 604, 605, 606.000001, 5000])
        )
        return (
            *key,
            maybe_null(rng.choice([7, 7, 2**60])),
            rng.choice(VOTERS),
            random_n_voters(key[0]),
            *make_timestamps(),
            received_at,
        )

    def make_score(_):
        return (
            maybe_null(skewed_choice(vertex_ids)),
            rng.choice(["visits", "visits_prev", "Visits"]),
            random_double(),
        )

    def make_peer_link(_):
        return (
            maybe_null(skewed_choice(vertex_ids)),
            maybe_null(rng.choice(vertex_ids)),
            maybe_null(rng.choice([1, 5, 2**31 - 1]), 0.3),
        )

    def make_ring_member(i):
        return (
            skewed_choice(range(size // 5)),
            (i - 99) ** 7,
            rng.choice([random_long(), *rng.sample(range(999), 9)]),
        )

    def make_version(i):
        record_id = skewed_choice(range(size // 8))
        version_no = maybe_null(
            rng.choice([i // 9, i // 9, random_long() // 2**58]), 0.1
        )
        return (
            i**5,
            record_id,
            version_no,
            maybe_null(random_long(), 0.2),
            rng.randint(1, 3),
            rng.randint(1, 4),
        )

    def make_token(position):
        if rng.random() < 0.1:
            return rng.choice(EDGE_CASE_TOKENS)
        return str(skewed_choice(vertex_ids) if position < 2 else rng.randint(-1, 9))

    def make_line(i):
        tokens = [
            make_token(position)
            for position in range(rng.choice([0, 1, 2, 4] + [3] * 12))
        ]
        return (
            f"file-{i % 3}",
            i * 50,
            rng.choice(["", " ", "\t"]) + rng.choice([" ", "\t", " \t "]).join(tokens),
        )

    links = make_rows(
        lambda _: (
            maybe_null(skewed_choice(vertex_ids)),
            maybe_null(skewed_choice(vertex_ids)),
            random_double(),
        )
    )
    link_keys = [row[:2] for row in links if None not in row[:2]][: size // 4] + [
        (1, -77),
        (-77, -77),
    ]
    return {
        "links": links,
        "link_changes": make_rows(
            lambda i: (
                i * 7,
                *rng.choice(link_keys),
                random_long(),
                rng.random() < 0.2,
                random_double(),
            )
        ),
        "link_labels": [
            (vertex, maybe_null(vertex % 4 == 0, 0.3)) for vertex in vertex_ids
        ],
        "score_vectors": make_rows(make_score),
        "peer_links": make_rows(make_peer_link, size // 3),
        "peers": [
            (
                v,
                maybe_null(random_long(), 0.2),
                maybe_null(rng.random() < 0.2),
                maybe_null(rng.random() < 0.4),
            )
            for v in vertex_ids[1:]
        ],
        "ring_members": make_rows(make_ring_member),
        "prepare_replies": make_rows(make_reply),
        "votes": make_rows(make_vote),
        "version_log": make_rows(make_version),
        "events": make_rows(
            lambda i: (
                i // 2,
                maybe_null(at(rng.randint(0, 30))),
                maybe_null(skewed_choice(range(size // 12))),
                random_double(),
            )
        ),
        "link_lines": [make_line(i) for i in range(size)],
        "peer_lines": [make_line(i) for i in range(size)],
    }


def write_tables(folder: Path, seed: int, size: int = 240) -> str:
    for name, rows in make_tables(seed, size).items():
        pq.write_table(
            make_arrow_table(LINES_SCHEMA if name.endswith("_lines") else name, rows),
            folder / f"{name}.parquet",
        )
    return str(folder)
