"""Tests for the built-in queries and pipeline, using the sample tables and a synthetic corpus with known cases."""

import zlib
from hashlib import sha256
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from faultcast.llm import queries, queries_sql
from faultcast.llm.tokens import ByteLevelBpe, resolve_vocabulary_path
from faultcast.session import run_in_parallel
from faultcast.storage import spool
from tests.compare import assert_same_rows, run_sql

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "score": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
QUERY_NAMES = (
    "near_duplicate_classes archive_round_trip top_inner_products source_divergences quality_scores main_texts "
    "languages nearest_by_cosine packed_pieces rotated_dialogues source_mix token_round_trip"
).split()


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def results(spark, folder) -> dict[str, pa.Table]:
    jobs = [
        lambda name=name: getattr(queries, name)(spark, folder).toArrow()
        for name in QUERY_NAMES
    ]
    return dict(zip(QUERY_NAMES, run_in_parallel(spark, jobs), strict=True))


def join_with_table(result: pa.Table, folder: str, table_name: str) -> pd.DataFrame:
    return result.to_pandas().merge(pd.read_parquet(f"{folder}/{table_name}.parquet"))


def write_corpus(folder, documents: list[tuple], labels: list[tuple]) -> str:
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, documents),
        ("labels", LABELS_SCHEMA, labels),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=False)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", QUERY_NAMES[:4])
def test_exact_queries_match_reference_sql(results, folder, name):
    assert_same_rows(results[name], run_sql(getattr(queries_sql, name.upper()), folder))


@pytest.mark.parametrize(
    ("name", "table", "guess", "truth", "folds"),
    [
        ("quality_scores", "labels", "predicted", "quality", (4, 2)),
        ("languages", "documents", "lang_pred", "lang", (3, 1)),
    ],
)
def test_held_out_accuracy(results, folder, name, table, guess, truth, folds):
    df = join_with_table(results[name], folder, table)
    assert df.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % folds[0] == folds[1] for doc_id in df.doc_id
    ]
    assert (df[guess] == df[truth])[df.held_out].mean() >= 0.97 and df.score.between(
        0, 1
    ).all()


class ArticleReader(HTMLParser):
    """Extract the text blocks of a page's ``article`` element using the standard library parser."""

    def __init__(self, source: str):
        super().__init__()
        self.blocks, self._inside = [], False
        self.feed(source)

    def handle_starttag(self, tag, attrs):
        self._inside |= tag == "article"
        self.blocks += [""] * (tag in ("article", "h1", "p"))
        self.handle_data(" " * (tag == "br"))

    def handle_endtag(self, tag):
        self._inside &= tag != "article"

    def handle_data(self, data):
        if self._inside:
            self.blocks[-1] += data


def test_extracted_text_matches_article_element(results, folder):
    pages = join_with_table(results["main_texts"], folder, "pages")
    blocks = [
        [" ".join(block.split()) for block in ArticleReader(source).blocks]
        for source in pages.html
    ]
    assert pages.text.tolist() == [
        "\n\n".join(filter(None, page_blocks)) for page_blocks in blocks
    ]
    assert (pages.n_chars == pages.text.str.len()).all()


def test_token_digests_match_reference_encoder(results, folder):
    df = join_with_table(results["token_round_trip"], folder, "documents")
    encode = ByteLevelBpe.from_file(
        resolve_vocabulary_path(queries.TOKENIZER)
    ).encoder()
    assert len(df) == pq.read_metadata(f"{folder}/documents.parquet").num_rows
    for row in df.itertuples():
        token_ids = encode(row.text)
        assert (row.n_tokens, row.ids_sha256) == (
            len(token_ids),
            sha256(token_ids.tobytes()).hexdigest(),
        )
        assert row.decoded_sha256 == sha256(row.text.encode()).hexdigest()


def test_approximate_search_recall_is_at_least_90_percent(results, folder):
    embeddings = pd.read_parquet(f"{folder}/embeddings.parquet")
    neighbours = results["nearest_by_cosine"].to_pandas()
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = np.where(np.eye(len(ids)), -2, vectors @ vectors.T)[ids % 50 == 0]
    top5_cutoffs = dict(
        zip(ids[ids % 50 == 0], np.sort(similarities)[:, -5], strict=True)
    )
    assert (
        neighbours.score >= neighbours.query_id.map(top5_cutoffs) - 1e-12
    ).sum() >= 0.9 * 5 * len(top5_cutoffs)


def test_remaining_queries_cover_input_tables(results, folder):
    n_documents = pq.read_metadata(f"{folder}/documents.parquet").num_rows
    pieces = results["packed_pieces"].to_pandas()
    mix = results["source_mix"].to_pandas()
    assert pieces.doc_id.nunique() == len(mix) == n_documents
    assert pieces.length.sum() > 0.99 * 1024 * pieces.sequence_id.nunique()
    assert mix.taken.sum() == pytest.approx(1.5 * mix["size"].sum(), rel=0.02)
    assert (
        results["nearest_by_cosine"].num_rows == results["top_inner_products"].num_rows
    )
    turns = pd.read_parquet(f"{folder}/conversations.parquet")
    assert (
        results["rotated_dialogues"].to_pandas().loss_spans.map(len).sum()
        == (turns.role != "system").sum()
    )
