"""Synthetic texts and DataFrames for testing the corpus operators."""

import random
import re
import string

from warpweft.frames import create_small_df

SYLLABLES = {
    "aa": "ka ki ku mo na ni ra ri so ta to wa".split(),
    "bb": "bel dor gen hul ist lach pfer sch ung zer über".split(),
    "cc": "ба ве го ду жи ко ла мы ни пр ст".split(),
}

# Unused input columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """score words position hash count key doc item size fingerprint component_id kept measures verdict label
    held_out start digest rank stratum good toxic n_words payload found _salt""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords  ",
    "exactly three words",
    "A b C d",
    "12 34 !!! ... ###",
    "it's WE'LL they'd've 'quoted' don’t",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße K ǅ é é ́alone",
    "no break   wide　 　 space line\u0085 next \x1c \x00nul",
    "中文 没有空格 한국어 हिन्दी 😀 👩‍👩‍👧 ½ ²",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> \n <|endoftext|>",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "a a a a a a a b a a a",
    "x" * 3_000 + " " + "abcdefghij" * 90,
]


def generate_text(seed, n_words, language="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return ``(doc_id, text)`` rows with edge-case texts, a very long text, null and duplicate ids, and duplicate rows."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text("long", 60_000)]))
    duplicate_row = (100, generate_text("twice", 70))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (101, generate_text("left", 60)),
        (101, generate_text("right", 60)),
        (None, generate_text("anonymous", 60)),
    ]


def table(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame from the rows and add any ``CONFLICTING_COLUMNS`` not in the schema."""
    df = create_small_df(spark, rows, schema).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def sort_rows(rows):
    """Return the rows as tuples, sorted by ``repr`` so that nulls are supported."""
    return sorted(map(tuple, rows), key=repr)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(previous[j] + (a != b), previous[j + 1] + 1, row[j] + 1))
    return row[-1]
