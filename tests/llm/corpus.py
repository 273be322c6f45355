"""Small corpora, all made up for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "north": ["ka", "tor", "vik", "sen", "ul", "rø", "sk", "heim"],
    "south": ["ma", "li", "ño", "ba", "ci", "do", "que", "za"],
    "east": ["ми", "ра", "ко", "ст", "вы", "же", "пол", "ня"],
}

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "two words",
    "12 345 !?",
    "ÉCOLE école école İstanbul ΟΔΟΣ straße",
    "no break em\u0085next\x1cfile ́mark",
    "😀 表意文字 🇹🇿 nul\x00byte",
    "it's <|endoftext|> they'll<|startoftext|>x 'S",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row shard slot size score draw epoch matches chunk digest payload route a.b".split()


def prose(seed, n_words, language="north"):
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(text, n_edits, seed):
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [words[index]] * 2, [f"x{seed % 7}"]]
        )
    return " ".join(words)


def documents(spark, texts):
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS])


def write_tables(folder, **tables):
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
