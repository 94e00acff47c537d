"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditmarts.sources.inputs import literal_rows

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "size",
    "tokens",
    "key",
    "fields",
    "row",
    "spans",
    "variant",
    "fitting",
    "cell",
    "content",
    "odds",
    "a.b",
)

SYLLABLES = {
    "aa": "ka ki ku ta to ma mi na ra shi yo wa".split(),
    "bb": "sch ung ein ber keit zu ö ü pf ach lich ge".split(),
    "cc": "eau oi é è ç ment elle eux que ier aux ou".split(),
}


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"x{rng.randrange(3)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame from (ID, text) pairs, with up to two partitions and conflicting column names."""
    return with_conflicting_columns(
        literal_rows(spark, rows, "doc_id long, text string").coalesce(2)
    )


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_like(folder, sample_dir: str, name: str, rows: list[dict]) -> None:
    """Write ``rows`` as Parquet using the schema of the matching table in ``sample_dir``."""
    schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
