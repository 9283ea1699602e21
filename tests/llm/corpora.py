"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql.functions import lit

from tallyhouse.sources.literals import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names of the temporary columns that the operators use internally.
WORKING_COLUMNS = """
    doc row key count line lines place digest removed fingerprint component leader cell tile hits hash item content
    anchor start found size copies target due lot block weight label rate word position tokens turns system score
""".split()

FULL_ROW_SHUFFLE_PATTERN = re.compile(r"\) Exchange\nInput .*\brow#")

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh ing ly".split(),
    "fr": "eau ment que ier elle eux oi ai é è ç aux".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть".split(),
}


def generate_text(seed, num_words, language="en"):
    """Generate ``num_words`` words from random syllables. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c "),
    (904, "One"),
    (905, "ÉTÉ Straße İ ΟΔΟΣ \x00 \x1c 漢字 😀 é"),
    (906, generate_text("repeated", 60)),
    (906, generate_text("repeated", 60)),
    (907, generate_text("first of one ID", 50)),
    (907, generate_text("second of one ID", 50)),
    (None, generate_text("no ID", 50)),
    (None, None),
    (-5, generate_text("very long", 40_000)),
]


def create_documents_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from ``rows``, adding ``WORKING_COLUMNS`` to expose column name collisions."""
    df = create_dataframe(spark, rows, schema)
    return df.select("*", *(lit(name).alias(name) for name in WORKING_COLUMNS))


def get_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    if len(words) < shingle_size:
        return [b" ".join(words)] if words else []
    return [
        b" ".join(words[start : start + shingle_size])
        for start in range(len(words) - shingle_size + 1)
    ]
