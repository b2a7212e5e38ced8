"""Small synthetic versions of the standard tables that cover edge cases.

Ids are non-contiguous and can be negative or very large, values are signed, and nulls, NaN and duplicates are common.
"""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from warpweft.sources.tables import SCHEMAS

DOC_IDS = [-7, *range(0, 150, 3), 3999, 4000, 2**40]
TERM_IDS = [-2, *range(1, 80, 2), 2**45]
VALUES = [1.0] * 8 + [2.0, 2.0, 3.0, 7.0, 0.0, -1.0, -1.0, 0.25, None, nan, inf, -inf]
LABELS = [0, 1, 2, 3, 3, 7, 19, None, -1, 20, 99]

# Synthetic matrix lines, many deliberately malformed, mapped to their reject reason (None if valid) for a 30 x 12 shape.
EXPECTED_REJECT_REASONS = {
    "1,2,3": None,
    "+1,002,+.5e1": None,
    "-0,0,2.": None,
    "4,5, \t2\x0b\r": None,
    "4,5,1,extra,fields": None,
    "6,1,1,\rnot,a,line": None,
    "29,11,0": None,
    "0000000000000000000000007,1,1": None,
    None: "too_few_fields",
    "": "too_few_fields",
    "1,2": "too_few_fields",
    "1;2;3": "too_few_fields",
    "\N{BOM}1,2,3": "bad_index",
    "i,j,value": "bad_index",
    " 1,2,3": "bad_index",
    "1\n,2,3": "bad_index",
    "1.0,2,3": "bad_index",
    '"1","2","3"': "bad_index",
    "\N{ARABIC-INDIC DIGIT ONE},2,3": "bad_index",
    "9223372036854775808,2,3": "bad_index",
    ",,": "bad_index",
    "1,2,": "bad_value",
    "1,2,.": "bad_value",
    "1,2,NaN": "bad_value",
    "1,2,1e999": "bad_value",
    "1,2,1d": "bad_value",
    "1,2,0x1p3": "bad_value",
    "1,2,3\r4,5,6": "bad_value",
    "1,2,\N{NO-BREAK SPACE}3": "bad_value",
    "30,0,1": "out_of_shape",
    "0,12,1": "out_of_shape",
    "-1,0,1": "out_of_shape",
    "9223372036854775807,0,1": "out_of_shape",
}

# Some dimension ids are never referenced, some referenced ids have no dimension row, and term 7 is a hot key.
REFERENCED_DOC_IDS = DOC_IDS[:-5] + DOC_IDS[-3:] + [1, 5 * 10**9]
REFERENCED_TERM_IDS = TERM_IDS[:-4] + [7] * 15 + [2**45, 0]

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


class RandomRowGenerator(random.Random):
    def with_copies(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 10) + [rows[0]] * 20

    def moment(self) -> datetime:
        return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
            hours=self.choice([0, 1, 1, 23, 24, 50, 71])
        )

    def rows(self, count: int, *column_choices: list) -> list[tuple]:
        return [tuple(map(self.choice, column_choices)) for _ in range(count)]


def make_corpus_tables(rng: RandomRowGenerator) -> dict[str, list]:
    docs = [
        (i, rng.choice(["a", "a", "a", "A", "", None]), rng.choice(LABELS))
        for i in DOC_IDS
    ]
    terms = [
        (j, rng.choice(["x", "X ", None, f"t{j}"]), rng.choice(LABELS))
        for j in TERM_IDS
    ]
    counts = rng.with_copies(
        rng.rows(700, REFERENCED_DOC_IDS, REFERENCED_TERM_IDS, VALUES)
    )

    links = rng.rows(
        90, REFERENCED_TERM_IDS[5:], REFERENCED_TERM_IDS, VALUES + [-0.5] * 12
    )
    links += [(1, j, -1.0 - (j % 3 == 0)) for j in TERM_IDS] + [
        (3, j, -1.0) for j in TERM_IDS if j not in (9, 41)
    ]
    links += [(5, 5, 2.0), (5, 9, 1.0), (9, 5, -1.0), (-2, -2, 1.0), (-2, -2, -1.0)]

    vectors = [
        [rng.choice([0.0, 0.0, 1.0, 4.0, -1.0]) for _ in range(128)] for _ in range(12)
    ]
    vectors += [None, [], [1.0] * 127, [1.0] * 129, [0.0] * 128] + [
        [2.0] * 127 + [x] for x in (None, nan, -inf)
    ]

    entry_choices = (
        REFERENCED_DOC_IDS + [None, 147],
        REFERENCED_TERM_IDS + [None],
        VALUES,
    )
    updates = [
        (*map(rng.choice, entry_choices), rng.choice([rng.moment()] * 9 + [None]))
        for _ in range(200)
    ]
    updates += [(i, j, -v, rng.moment()) for i, j, v in counts[100:140] if v]
    updates += [(0, 1, v, datetime(1969, 12, 31, 12, tzinfo=UTC)) for v in (1.0, -1.0)]
    return {
        "corpus_docs": docs + [(151, "empty", 3)],
        "corpus_terms": terms,
        "term_counts": counts,
        "term_links": links,
        "doc_vectors": list(zip(DOC_IDS, vectors)),
        "count_updates": rng.with_copies(
            [(n, *update, rng.moment()) for n, update in enumerate(updates)]
        ),
    }


def make_text_tables(rng: RandomRowGenerator) -> dict[str, list]:
    lines = []
    for matrix, n_cols in (
        ("narrow", 11),
        ("wide", 45),
        ("Wide", 3),
        ("", 3),
        ("a/b=c", 3),
    ):
        well_formed_lines = [
            f"{i},{j},{v}"
            for i, j, v in rng.rows(
                12 * n_cols, range(28), range(n_cols), [1, 1, 2.0, 5, -1]
            )
        ]
        lines += [
            (matrix, line)
            for line in ["\N{BOM}0,0,9", *well_formed_lines, *EXPECTED_REJECT_REASONS]
        ]
    shapes = [
        ("narrow", 30, 5),
        ("narrow", 10, 12),
        ("wide", 30, 50),
        ("", 9, 9),
        ("a/b=c", 9, 2),
        ("idle", 1, 1),
    ]
    operands = rng.rows(
        600, [3, 20, 100, 5], [80, 90, 10], range(-1, 14), range(-1, 22), VALUES
    )
    return {
        "matrix_lines": [(n, *line) for n, line in enumerate(lines)],
        "matrix_shapes": shapes,
        "small_operands": rng.with_copies(operands),
    }


def make_graph_tables(rng: RandomRowGenerator) -> dict[str, list]:
    word_ids = [2**40 + n for n in range(15)]
    edges = rng.rows(
        220, word_ids * 4 + DOC_IDS[:9], DOC_IDS[:40] + word_ids[:5], VALUES
    ) + [(3, 3, 2.0), (900, 901, 0.0)]
    vertices = DOC_IDS[4:45] + word_ids[2:]

    def make_label_update(update_id: int) -> tuple:
        vertex = rng.choice(vertices[:25] + [None, -5])
        label = rng.choice(LABELS)
        return (
            update_id,
            vertex,
            label,
            rng.choice([rng.moment(), rng.moment(), None]),
            rng.moment(),
        )

    return {
        "graph_edges": rng.with_copies(edges),
        "graph_vertices": [(vertex, rng.choice(LABELS)) for vertex in vertices],
        "label_updates": rng.with_copies([make_label_update(n) for n in range(120)]),
    }


def make_raw_tables(rng: RandomRowGenerator) -> dict[str, list]:
    # The last letters of the two vocabularies sort in opposite orders by code point and by UTF-16 code unit.
    vocabularies = [
        ["Éa", "éb", "zc", "\N{DESERET SMALL LETTER BEE}"],
        ["ka", "KB", "k3c", "\N{FULLWIDTH LATIN SMALL LETTER A}"],
    ]
    texts = [
        " ".join(rng.choices(vocabularies[n % 2] + ["both"], k=8)) for n in range(24)
    ] + [None, "", "rare 123"]
    return {
        "documents": list(zip(DOC_IDS, texts)),
        "orders": [(n, rng.choice([*range(12), None])) for n in range(40)],
        "lineitem": rng.with_copies(
            rng.rows(150, range(44), [*range(15), None], VALUES)
        ),
    }


def write_edge_case_tables(folder: Path) -> None:
    rng = RandomRowGenerator(7)
    for name, rows in (
        make_corpus_tables(rng)
        | make_text_tables(rng)
        | make_graph_tables(rng)
        | make_raw_tables(rng)
    ).items():
        column_types = {
            column: ARROW_TYPES[type_name]
            for column, type_name in map(str.split, SCHEMAS[name].split(", "))
        }
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row, strict=True)) for row in rows],
            pa.schema(column_types),
        )
        pq.write_table(table, folder / f"{name}.parquet")
