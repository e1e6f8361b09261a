"""Synthetic texts and helpers for the corpus tests. Many texts are deliberately malformed."""

import random

from tests.helpers import create_df

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \r\n\x0b\x0c",
    "12 + 34",
    "a",
    "\x00",
    "  two  spaces  ",
    "Straße İstanbul ǅ ﬁ",
    "日本語のテキスト 😀 \U0010fffd",
    "no\xa0break   em  　 end\x85 ",
    "<s>a</s> <unk> <|endoftext|> ▁marked▁ x<|endoftext|>  y",
    "it's we'll 'd",
]


def vocabulary(size, letters="abcdefghij", seed=0):
    rng, words = random.Random(seed), set()
    while len(words) < size:
        words.add("".join(rng.choices(letters, k=rng.randint(2, 11))))
    return sorted(words, key=lambda word: (len(word), word))


def sample_words(rng, words, length):
    """Sample words from a Zipf distribution to mimic natural language."""
    return rng.choices(words, [1 / rank for rank in range(1, len(words) + 1)], k=length)


def apply_random_edits(rng, items, num_edits, alphabet):
    """Return a copy of ``items`` with ``num_edits`` random substitutions, inserts or deletes."""
    items = list(items)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(items)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        items[pos : pos + num_deleted] = rng.choices(
            alphabet, k=num_inserted if len(items) > 1 else 1
        )
    return items


def edit_distances(pattern, text, free_start=False):
    """Return the Levenshtein distance from ``pattern`` to each prefix of ``text``.

    With ``free_start``, use the best-matching substring that ends at each position instead.
    """
    row = [0 if free_start else n for n in range(len(text) + 1)]
    for pattern_item in pattern:
        prev_row, row = row, [row[0] + 1]
        for n, text_item in enumerate(text):
            row.append(
                min(
                    row[n] + 1,
                    prev_row[n + 1] + 1,
                    prev_row[n] + (pattern_item != text_item),
                )
            )
    return row


def reference_components(nodes, edges):
    components = {node: node for node in nodes}
    while any(components[a] != components[b] for a, b in edges):
        for a, b in edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def documents(spark, texts):
    return create_df(spark, enumerate(texts), DOCS_SCHEMA).repartition(3)
