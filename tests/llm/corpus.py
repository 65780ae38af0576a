"""Builders for small test corpora. All text is synthetic, and some is deliberately garbled."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD = re.compile(r"[^\x20\x09-\x0D]+")

_LANGUAGES = {
    "en": (
        "the of and to a in is that".split(),
        "th er on an re he ing ed nd ha at es".split(),
    ),
    "fr": (
        "de la le et les des en un".split(),
        "é è ou ai eau ment que re ier vi pa ç".split(),
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "É two",
    "é two",
    "no break wide\x1cgap\x85line and more",
    "nul\x00byte 😀😀 日本語のテキスト é ß İ",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "#*$%&|<> " * 12,
    "a" * 700,
    "ab " * 300,
    "it's   we'll\n\n  x  y <|endoftext|> 12345 \n",
]


def prose(seed: int, words: int, lang: str = "en") -> str:
    rng, (stopwords, syllables) = random.Random(seed), _LANGUAGES[lang]

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(stopwords)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    sentences = [
        [generate_word() for _ in range(min(10, words - i))]
        for i in range(0, words, 10)
    ]
    return "".join(
        " ".join(s).capitalize() + rng.choice([". ", ".\n"]) for s in sentences
    ).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return WORD.findall(ascii_lower(text))


def documents(
    spark: SparkSession, texts: list | dict, lang: str | None = "en"
) -> DataFrame:
    """Build a documents DataFrame from an id-to-text dict, or a list with ids assigned from 0."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_documents_df(spark, [(doc_id, text, lang) for doc_id, text in pairs])


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def make_df(spark: SparkSession, rows: list[tuple], **types: pa.DataType) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(table).repartition(3)


def stored(data_dir: str, table_name: str, key_column: str, value_column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[key_column].to_pylist(), table[value_column].to_pylist()))


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return rows.withColumns(dict.fromkeys((*names, "_slice", "a.b"), lit("mine")))
