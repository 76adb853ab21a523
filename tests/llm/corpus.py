"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re

from settlecast.sources.small import create_small_df

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "\n\nTwo  spaces,\ttabs and\r\nline ends \n",
    "It's they're we'VE I'm 'll 'l 'r've ''s !'s don't o'clock '",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße ǅ é ﬁ Å",
    "日本語のテキスト、空白なし。 한국어 ١٢٣ ½ Ⅷ",
    "👩‍👩‍👧 emoji 🙂🙂 \x00 \x1c \x85 \xa0   ﻿ \U0010ffff",
    "<|endoftext|> inside<|startoftext|>text <|ENDOFTEXT|> </w>",
]

# Column names that the operators use internally, plus some that need quoting.
CLASHING_NAMES = (
    "row node digest document place key salt parts n_rows found stratum level slice turn gone "
    "c0 c1 filter_word unchanged_row"
).split() + ["a.b", "with space"]


def generate_text(seed, n_words):
    """Generate random words deterministically; different seeds give unrelated texts."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "den",
        "es",
        "for",
        "gu",
        "hi",
        "lo",
        "mer",
        "ni",
        "tion",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark, texts, ids=None):
    """Create a ``(doc_id, text)`` DataFrame, numbered from 0 unless ``ids`` is given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return create_small_df(spark, records, "doc_id long, text string").coalesce(3)


def collect_by_doc_id(df, column):
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def edit_distance(source, target, anywhere=False):
    """Compute the Levenshtein distance by dynamic programming.

    If ``anywhere`` is set, return the minimum distance to any substring of ``target``.
    """
    row = [0] * (len(target) + 1) if anywhere else list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return min(row) if anywhere else row[-1]


def apply_random_edits(items, n_edits, alphabet, rng):
    """Return a copy of ``items`` with random insertions, deletions and substitutions."""
    items = list(items)
    for _ in range(n_edits):
        position = rng.randint(0, len(items))
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[position : position + n_deleted] = rng.choices(alphabet, k=n_inserted)
    return items
