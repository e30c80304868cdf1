"""Tests for the predefined corpus queries, run against the sample tables."""

import hashlib
import html
import math
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfward.llm import main_text, queries
from shelfward.llm.__main__ import main
from tests.builders import values
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def folder(sample_inputs):
    return str(sample_inputs / "sf0.01")


@pytest.fixture
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    "name",
    ["document_groups", "vector_groups", "benchmark_overlaps", "top_collocations"],
)
def test_queries_match_reference_sql(spark, folder, name):
    expected = run_sql(folder, queries.statement(name))
    assert_same_rows(getattr(queries, name)(spark, folder), expected)


def test_vector_groups_match_reference_sql_with_near_duplicates(
    spark, folder, tmp_path
):
    table, rng = pq.read_table(f"{folder}/embeddings.parquet"), np.random.default_rng(0)
    # Add synthetic near duplicates, about half of which meet the similarity threshold.
    noisy_rows = [
        row
        | {
            "vec_id": 10_000 + n,
            "embedding": row["embedding"] + rng.normal(0, 0.048, 64),
        }
        for n, row in enumerate(table.to_pylist()[:100] * 3)
    ]
    noisy_table = pa.Table.from_pylist(
        [row | {"embedding": list(row["embedding"])} for row in noisy_rows]
    )
    table = pa.concat_tables([table, noisy_table.cast(table.schema)])
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = run_sql(tmp_path, queries.statement("vector_groups"))
    assert 50 < expected["kept"].to_pylist().count(False) < 280
    assert_same_rows(queries.vector_groups(spark, str(tmp_path)), expected)


def article(markup):
    blocks = re.split(
        r"</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.S)[1]
    )
    blocks = (html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks)
    return "\n\n".join(" ".join(words) for words in blocks if words)


def test_text_density_finds_articles_without_semantic_tags_or_classes(
    spark, folder, tmp_path, monkeypatch
):
    pages = pq.read_table(f"{folder}/pages.parquet").sort_by("page_id").to_pylist()
    articles = [article(page["html"]) for page in pages]
    for page in pages:
        page["html"] = re.sub(
            '<(/?)(article|nav|footer|div class="ad")>', r"<\1div>", page["html"]
        )
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    actual = values(queries.page_main_texts(spark, str(tmp_path)), "page_id", "text")
    assert [text for _, text in actual] == articles

    monkeypatch.setattr(main_text, "composite_density", lambda *_: 1.0)
    assert [main_text.main_text(page["html"]) for page in pages] != articles


def test_page_main_texts_cli_writes_article_text(spark, folder, tmp_path):
    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    main(["page_main_texts", f"--input={folder}", f"--output={tmp_path}/texts"])
    actual = values(
        spark.read.parquet(f"{tmp_path}/texts"), "page_id", "text", "n_chars"
    )
    assert actual == sorted(
        (p["page_id"], text := article(p["html"]), len(text)) for p in pages
    )


def test_token_files_match_reference_tokenizer(spark, folder, texts, library_ids):
    ids_per_doc = [np.array(library_ids(text) + [0], "<u4") for text in texts.values()]
    assert values(queries.token_file_contents(spark, folder)) == [
        (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for doc_id, start, token_ids in zip(
            texts, accumulate(map(len, ids_per_doc), initial=0), ids_per_doc
        )
    ]


def test_packed_sequence_count_is_near_optimal(spark, folder):
    lengths, sequence_ids = zip(
        *values(queries.packed_pieces(spark, folder), "length", "sequence_id")
    )
    # Martello-Toth lower bound: a chunk of at least `cutoff` tokens cannot share a sequence with
    # one longer than `1024 - cutoff`.
    lower_bound = max(
        sum(n > 1024 - cutoff for n in lengths)
        + max(
            sum(512 < n <= 1024 - cutoff for n in lengths),
            math.ceil(sum(n for n in lengths if cutoff <= n <= 1024 - cutoff) / 1024),
        )
        for cutoff in range(1, 513)
    )
    assert len(set(sequence_ids)) <= 1.01 * lower_bound


def test_toxicity_is_predicted_on_held_out_documents(spark, sample_inputs):
    folder = str(sample_inputs / "sf0.1")
    scored = queries.toxicity_scores(spark, folder).filter("held_out")
    rows = scored.join(queries.table(spark, folder, "labels"), "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    # Some garbled documents are labelled toxic even though their text no longer contains an insult.
    assert np.mean([row.predicted for row in rows if row.toxic and row.quality]) > 0.97
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01


def test_url_verdicts_cover_all_pages_and_follow_matched_rules(spark, folder):
    verdicts = values(queries.url_verdicts(spark, folder), "rule", "verdict")
    assert len(verdicts) == pq.read_metadata(f"{folder}/pages.parquet").num_rows
    rule_verdicts = {(str(rule), rule.verdict) for rule in queries.URL_RULES}
    assert set(verdicts) <= {
        *rule_verdicts,
        (None, "allow"),
        (None, "block"),
    } and rule_verdicts & set(verdicts)


def test_host_without_articles_is_blocked_by_reputation(spark, tmp_path):
    # The URLs and pages are synthetic.
    html_by_host = {"good.org": "<p>Some words.</p>", "farm.org": "<a href=x>Buy</a>"}
    pages = [
        (f"http://www.{host}/{n}", markup)
        for host, markup in html_by_host.items()
        for n in range(30)
    ]
    pages += [("http://new.farm.org/", None), ("http://new.good.org/", None)]
    rows = [(n, *page) for n, page in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    df.coalesce(1).write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = dict(
        values(queries.url_verdicts(spark, str(tmp_path)), "host", "verdict")
    )
    assert verdicts == {
        f"{subdomain}.{domain}": verdict
        for domain, verdict in (("good.org", "allow"), ("farm.org", "block"))
        for subdomain in ("www", "new")
    }


def test_whitened_components_match_full_eigendecomposition(spark, folder, tmp_path):
    source = pq.read_table(
        f"{folder}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    vectors = source.sort_by("vec_id")["embedding"].to_pylist()
    vectors += vectors[:50]
    vectors_with_invalid = [*vectors, None, [None] * 64, [math.nan] * 64]
    table = pa.table(
        {"vec_id": range(len(vectors_with_invalid)), "embedding": vectors_with_invalid},
        source.schema,
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")

    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    x_fit = np.unique(x, axis=0)
    variances, axes = np.linalg.eigh(np.cov(x_fit.T, bias=True))
    expected = (x - x_fit.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    deviations = np.square(len(x_fit) * x - x_fit.sum(axis=0)).sum(axis=1)

    actual = values(queries.whitened_components(spark, str(tmp_path)))
    assert [row[:4] for row in actual] == [
        (n, component, len(x_fit), deviations[n])
        for n in range(len(x))
        for component in (1, 2, 3, 4)
    ]
    whitened, explained, errors = np.array([row[4:] for row in actual]).T.reshape(
        3, -1, 4
    )
    assert whitened == pytest.approx(
        expected * np.sign(whitened[0] * expected[0]), abs=1e-9
    )
    assert explained[0] == pytest.approx(variances[:-5:-1] / variances.sum(), rel=1e-12)
    assert errors.max() < 1e-12


def test_token_round_trips_match_reference_ids_and_original_text(
    spark, folder, texts, multilingual_ids
):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert values(queries.token_round_trips(spark, folder)) == [
        (
            doc_id,
            len(ids := multilingual_ids(text)),
            digest(",".join(map(str, ids))),
            digest(text),
        )
        for doc_id, text in texts.items()
    ]


def test_secret_span_offsets_match_source_text(spark, folder, texts):
    rows = queries.secret_spans(spark, folder).collect()
    assert len(rows) == len(texts) and sum(row.n_hex for row in rows)
    for row in rows:
        base_spans = re.findall(r"(assign|access|hex):(\d+):(\d+)", row.spans)
        serialised = ",".join(map(":".join, base_spans))
        assert row.base_sha256 == hashlib.sha256(serialised.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(base_spans)
        hex_secrets = [
            texts[row.doc_id][int(start) : int(end)]
            for kind, start, end in base_spans
            if kind == "hex"
        ]
        assert hex_secrets == re.findall("[0-9a-f]{24,}", texts[row.doc_id])
