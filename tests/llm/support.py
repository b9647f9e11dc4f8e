"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.compare import collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka ki ku ta te to na ni mi mo sa su ra ri".split(),
    "bb": "sch ung ber eit ich zün pf lä ver gen ach".split(),
    "cc": "пра ви до ко сти на ле жи ро му ча".split(),
}


def random_text(seed, num_words: int, lang: str = "aa") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def replace_words(text: str, positions, prefix="x") -> str:
    """Replace the words at the given positions with ``<prefix><index>`` placeholders."""
    return " ".join(
        f"{prefix}{i}" if i in positions else x for i, x in enumerate(text.split(" "))
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    raw = (text or "").encode()
    return re.findall(r"[^\x20\x09-\x0D]+", (raw.lower() if lower else raw).decode())


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame, using defaults for omitted trailing columns."""
    padded_rows = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and long texts, ties, and duplicate IDs/rows."""
    duplicate_row = (7, random_text("repeated", 70), "aa", "web")
    return [
        (1, None, "aa", "web"),
        (2, "", None, None),
        (3, " \t\n\x0b\x0c\r", "aa", "web"),
        (4, "One", "aa", None),
        (5, "İ Ǆ 👩‍🔬 x\x1cy\x00z <|endoftext|> it's  \n\n 12", None, "Ünï"),
        (6, random_text("long", 180_000), "aa", "books"),
        duplicate_row,
        duplicate_row,
        (8, random_text("first", 70, "bb"), "bb", "web"),
        (8, random_text("second", 70, "bb"), "bb", "news"),
        (None, random_text("nameless", 70), "aa", "web"),
        (None, None, None, None),
        (-9, "123 456 ...", "aa", ""),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with output and internal names, plus a non-conflicting ``note``."""
    names = """size shard slot kept score n_words node root pool row key value start end source_id
        spans copies extra target source_size weight epoch lines line place draw dimension group band
        token_ids decoded found _id _mark _salt _key _range _part _fit _cuts _sources _removed _share
        _depleted _first _carried _epochs _cut_key _cut_size _wins _rows _before note""".split()
    return df.withColumns({name: lit("extra") for name in names})


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect columns into a dict keyed by ``doc_id``, as tuples or as scalars for one column."""
    rows = collect_rows(df.select("doc_id", *columns))
    return {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}
