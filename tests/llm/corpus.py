"""Small test corpora covering edge cases. All texts, including the garbled ones, are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.builders import Rows, make_arrow_table, make_df

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}
# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "key row lane node root part first digest bucket score kept held_out n_words n_tokens topic fingerprint ids start "
    "component_id rejected_by lang_pred document training vector tokens value0 level0 rate salt count a.b"
).split()

_SYLLABLES = {
    "aa": "ka lo mi ta ri no su ve",
    "bb": "sch ber ung ein ach tz pf ü",
    "cc": "да ко ми ст ра по ле ж",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in split_words(text)]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables = _SYLLABLES[lang].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return (
        "".join(word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words)
        .strip()
        .capitalize()
    )


def make_edge_case_documents(long_words: int = 30_000) -> list[tuple]:
    """Build documents with nulls in every column, empty and very long texts, unusual whitespace, and duplicate rows
    and IDs.
    """
    rng = random.Random(0)
    normal_texts = [
        generate_text(rng, rng.randint(25, 120), lang)
        for lang in ("aa", "bb")
        for _ in range(10)
    ]
    edge_case_texts = [
        None,
        "",
        " \t\n\v\f\r",
        "One",
        "one two three",
        "1234 5678 !!",
        "ÉCOLE École école İ ß x   y\u0085 z \x00\x1f 😀 é 中文　 文本",
        "It's <|endoftext|> they'll  x<|startoftext|>y   \n\n a.b",
        "a\n\na\n \n \na\r\nb\na",
        "la " * 40,
        "x" * 5000,
        generate_text(rng, long_words),
    ]
    rows = [
        (n, text, "aa" if n < 10 else "bb", f"site{n % 3}")
        for n, text in enumerate(normal_texts)
    ]
    rows += [(100 + n, text, None, None) for n, text in enumerate(edge_case_texts)]
    rows += [
        (1, normal_texts[12], "bb", None),
        (-5, normal_texts[3], "aa", "site0"),
        (None, normal_texts[4], None, ""),
    ]
    return [*rows, rows[0], rows[0]]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    return make_df(spark, TABLES["documents"], rows)


def make_text_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("clash")))


def write_corpus(data_dir: Path, **tables: Rows) -> str:
    """Write the corpus tables to ``data_dir`` with ``CLASHING_COLUMNS`` added. Omitted tables are written empty."""
    for name, ddl in TABLES.items():
        table = make_arrow_table(tables.get(name, []), StructType.fromDDL(ddl))
        for column_name in CLASHING_COLUMNS:
            table = table.append_column(column_name, table.column(0).cast("string"))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
