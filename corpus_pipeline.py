"""From raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the dataset directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns,
regardless of column names. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from quillwake.llm import bpe, language
from quillwake.llm.decontamination import decontaminate
from quillwake.llm.jaccard import drop_near_duplicates
from quillwake.llm.queries import load_benchmark_items, load_multilingual_codec, read
from quillwake.llm.substrings import remove_duplicate_substrings
from quillwake.session import materialize, workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or fail the 0.5 language score threshold.

    The model is trained on documents with a `lang` label and applied to all documents. Without any
    labels, only texts with no letters are dropped. Duplicate rows are kept or dropped together.
    """
    model = language.train(docs)
    if model.languages == [language.UNDETERMINED]:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return language.filter_by_language(docs, model, min_score=0.5)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster (Jaccard 0.8 on 5-word shingles).

    Duplicate rows collapse to one, null ids sort last, and texts without words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans that already occurred earlier, and drop texts left empty as a result.

    `n_chars` is recomputed for modified texts. Other rows, including null and empty texts, are
    unchanged. Duplicate rows are not matched against each other.
    """
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", struct("*").alias("row")), window=20
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    is_unchanged = col("n_removed") == 0
    return (
        deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
        .select(when(is_unchanged, col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is contaminated by a `benchmark` item. Null and empty texts are kept."""
    return decontaminate(docs, load_benchmark_items(spark, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, verifying that the encoding round-trips.

    Null and empty texts have no tokens.
    """
    return bpe.encode(docs, load_multilingual_codec(), verify=True).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's `documents`, materializing each result as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read(spark, sf_dir, "documents")
    with workspace(spark, "corpus") as materializer:
        for _, stage in cleaning_stages:
            docs = materializer(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "tokens")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus-pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
