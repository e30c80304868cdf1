"""Queries that run each corpus operator on a folder of tables, using production settings.

The folder holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each as
``NAME.parquet``. The ``.sql`` files next to this module are DuckDB equivalents of some queries.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode, size

from shelfward.functions.sql import case_when, record
from shelfward.llm.byte_bpe import ByteBpe
from shelfward.llm.collocations import (
    PhraseRules,
    top_phrases_per_language,
    find_collocations,
)
from shelfward.llm.decontamination import with_contamination
from shelfward.llm.embedding_dedup import embedding_groups
from shelfward.llm.line_dedup import LineMatchConfig, deduplicate_lines
from shelfward.llm.main_text import with_main_text
from shelfward.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from shelfward.llm.packing import PackingConfig, tokenize_and_chunk, assign_to_sequences
from shelfward.llm.secret_scan import SECRET_TYPES, find_secrets
from shelfward.llm.token_files import read_token_files, write_token_files
from shelfward.llm.tokenization import Vocabulary
from shelfward.llm.toxicity import fit_lexicon, with_toxicity
from shelfward.llm.url_filter import Rule, classify_urls
from shelfward.llm.whitening import IS_VALID_EMBEDDING, fit_whitening, with_whitened
from shelfward.operators.relational import aggregate_by
from shelfward.sources.folders import new_work_folder

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Lines are whole paragraphs, where replacing a single word already takes more than a few edits.
LINE_MATCH = LineMatchConfig(edit_percent=5)

# Hold out 20% of the documents for model evaluation.
_IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels that are not in the holdout set."""
    return table(spark, folder, "labels").filter(f"NOT ({_IS_HELD_OUT})")


def byte_bpe(spark: SparkSession, tokenizer_folder: str | None = None) -> Vocabulary:
    """Load the byte-level BPE tokenizer, from ``TOKENIZER_DIR`` by default."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return Vocabulary(spark, Path(folder, "byte_bpe_50k.json"))


def statement(name: str) -> str:
    """Read the named DuckDB SQL statement, which expects the tables to be registered as views."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length."""
    pages = with_main_text(table(spark, folder, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking those at least 85% similar by three-word shingles."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_duplicate_groups(table(spark, folder, "documents"), config)


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are at least 95% similar to an earlier line, or within 2 edits of one."""
    return deduplicate_lines(
        table(spark, folder, "documents").select("doc_id", "text"), LINE_MATCH
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read them back and summarize each document."""
    output_folder = new_work_folder(spark, "token-files")
    write_token_files(
        table(spark, folder, "documents"), output_folder, byte_bpe(spark), end_id=0
    )
    return read_token_files(spark, output_folder).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Assign document chunks to 1024-token sequences, with a checksum for each chunk."""
    config = PackingConfig(tokens=1024)
    chunks = tokenize_and_chunk(
        docs, byte_bpe(docs.sparkSession), end_id=2, tokens=config.tokens
    )
    return assign_to_sequences(
        chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), config
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the :func:`packing_plan` for all documents."""
    return packing_plan(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the training labels."""
    docs = table(spark, folder, "documents")
    scored = with_toxicity(docs, fit_lexicon(docs, training_labels(spark, folder)))
    return scored.selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings within each label, linking those with cosine similarity of at least 0.93."""
    return embedding_groups(table(spark, folder, "embeddings"), threshold=0.93)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the URL of each page.

    For host reputation, a page is labelled bad if its main text is empty or toxic.
    """
    pages = table(spark, folder, "pages")
    fetched = pages.filter("html IS NOT NULL").select("url", "html")
    url_labels = with_toxicity(with_main_text(fetched)).selectExpr(
        "url", "text = '' OR score >= 0.5 AS bad"
    )
    return classify_urls(pages.select("page_id", "url"), url_labels, URL_RULES).drop(
        "url"
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark, and which items match."""
    docs = table(spark, folder, "documents")
    benchmark = table(spark, folder, "benchmark")
    return with_contamination(
        docs.select("doc_id", "text"), benchmark, window=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find each document's secrets, using ``source`` as the owner and ``doc_id`` as the repository.

    For base secret types the span covers the full match, so an assignment's span includes the name.
    """

    def build_count_expr(condition: str) -> str:
        return f"bigint(size(filter(secrets, s -> {condition})))"

    def build_spans_expr(secrets_expr: str) -> str:
        span = record(
            start="if(s.is_base, s.match_start, s.start)",
            rank=case_when(
                "s.kind", {kind.name: rank for rank, kind in enumerate(SECRET_TYPES)}
            ),
            kind="s.kind",
            end="s.end",
        )
        sorted_spans = f"sort_array(transform({secrets_expr}, s -> {span}))"
        return f"array_join(transform({sorted_spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return find_secrets(table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *(
            f"{build_count_expr(f's.kind = {kind!r}')} AS n_{kind}"
            for kind in ("assign", "access", "hex")
        ),
        f"sha2({build_spans_expr('filter(secrets, s -> s.is_base)')}, 256) AS base_sha256",
        f"{build_spans_expr('secrets')} AS spans",
        *(
            f"{build_count_expr(f's.status = {status!r}')} AS n_{status}"
            for status in ("live", "example")
        ),
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 two- or three-word phrases that occur at least ten times."""
    rules = PhraseRules(max_words=3, min_count=10, nested_percent=50)
    return top_phrases_per_language(
        find_collocations(table(spark, folder, "documents"), rules), 2000
    )


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize embeddings in steps of 1/256 and whiten them on the top four principal components.

    The model is fitted on the ``n`` distinct vectors. ``deviation`` is a vector's exact squared
    distance from their mean, multiplied by ``n`` squared. It is null on 64-bit overflow.
    """
    vectors = table(spark, folder, "embeddings").filter(IS_VALID_EMBEDDING)
    vectors = vectors.selectExpr(
        "vec_id", "transform(embedding, c -> floor(256D * c)) embedding"
    )
    distinct_vectors = vectors.select("embedding").distinct()
    model = fit_whitening(distinct_vectors, components=4)

    training_vectors = distinct_vectors.filter(size("embedding") == len(model.mean))
    sums = aggregate_by(
        training_vectors.select(posexplode("embedding")), ["pos"], "try_sum(col)"
    ).collect()
    offset_lambda = (
        f"(x, total) -> try_subtract(try_multiply(x, {model.count}L), total)"
    )
    offsets = f"zip_with(embedding, sums, {offset_lambda})"
    whitened = with_whitened(vectors, model).withColumns(
        {
            "sums": lit([total for _, total in sorted(sums)]).cast("array<long>"),
            "shares": lit(model.explained.tolist()).cast("array<double>"),
            "identity_error": lit(model.identity_error),
        }
    )
    deviation = (
        f"aggregate({offsets}, 0L, (total, x) -> try_add(total, try_multiply(x, x)))"
    )
    return whitened.selectExpr(
        "*", "posexplode(whitened) AS (place, value)"
    ).selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{model.count}L AS n",
        f"{deviation} AS deviation",
        "value AS whitened",
        "shares[place] AS explained",
        "identity_error",
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip each document through the multilingual tokenizer and hash its ids and text."""
    codec = ByteBpe(
        spark, Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    return codec.round_trip(table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
