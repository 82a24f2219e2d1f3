"""Small test corpora. All texts are synthetic and their words are meaningless."""

import random

from tests.support import table

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row score features label key cuts count size start whole terms digest block pos".split()
EDGE_CASE_SCHEMA = ", ".join(
    [
        "lang string",
        "doc_id bigint",
        "text string",
        *(f"{name} string" for name in CONFLICTING_COLUMNS),
    ]
)


def words(seed, count, vocab_size=5_000):
    """Generate random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(count))
    syllables = "ba ke li mo nu pa re si to vü".split()
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def generate_text(seed, count):
    return " ".join(words(seed, count))


def replace_words(text, *positions):
    """Replace the words at the given positions with new placeholder words."""
    tokens = text.split()
    for position in positions:
        tokens[position] = f"edit{position}"
    return " ".join(tokens)


def documents(spark, texts, num_partitions=1):
    """Create a documents DataFrame from an id-to-text dict or a sequence numbered from 0."""
    records = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return table(spark, "doc_id bigint, text string", records).repartition(
        num_partitions
    )


LONG_TEXT = generate_text("long", 150_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, generate_text(4, 80)),
    (4, generate_text(4, 80)),
    (5, "one"),
    (5, "other"),
    (None, generate_text(6, 80)),
    (-(2**62), LONG_TEXT),
    (2**62, LONG_TEXT),
]
EDGE_CASE_IDS = [-(2**62), 1, 2, 3, 4, 5, 2**62]


def make_edge_case_documents(spark, rows=EDGE_CASE_ROWS):
    """Create documents with null, blank and long texts, duplicates, a null id and name clashes."""
    return table(
        spark, EDGE_CASE_SCHEMA, [(None, *row, *CONFLICTING_COLUMNS) for row in rows]
    )
