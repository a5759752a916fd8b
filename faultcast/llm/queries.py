"""Queries that run each operator with production settings, given a Spark session and a folder of corpus tables.

The folder holds ``documents``, ``labels``, ``pages``, ``embeddings`` and ``conversations`` as ``<name>.parquet``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.llm import warc
from faultcast.llm.bpe import BpeCodec
from faultcast.llm.chat import render_perspectives, with_token_masks
from faultcast.llm.cross_polytope import CosineIndex
from faultcast.llm.divergence import DivergenceAudit
from faultcast.llm.extraction import ContentModel, label_pages_from_markup
from faultcast.llm.kd_search import exact_top_k
from faultcast.llm.language import LanguageModel
from faultcast.llm.layouts import generate_synthetic_pages
from faultcast.llm.merkle import MerkleManifest, row_hash, verified
from faultcast.llm.minhash import MinHashScheme
from faultcast.llm.mixing import DataMixture, cyclic_weights
from faultcast.llm.near_duplicates import cluster_near_duplicates
from faultcast.llm.packing import pack_by_retrieval
from faultcast.llm.quality import QualityModel
from faultcast.llm.tokens import ByteLevelBpe, read_pieces, resolve_vocabulary_path
from faultcast.llm.vector_shards import filter_valid_vectors
from faultcast.sources.landed import LandedTables
from faultcast.storage import new_work_folder

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_PIECES = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 1024

_NEIGHBOURS = 5
_IS_QUERY = "vec_id % 50 = 0"


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold``, or null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    return (
        LandedTables(spark, folder)
        .read("labels")
        .selectExpr("doc_id", "quality AS label")
    )


def training_mix(documents: DataFrame, quality: Column | None = None) -> DataMixture:
    """Build a mixture of 1.5x the corpus size, with cyclic source weights 3, 1, 2 and at most two epochs per source."""
    return DataMixture(
        documents,
        cyclic_weights([3, 1, 2]),
        budget_share=1.5,
        max_epochs=2,
        quality=quality,
    )


def training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents, each terminated by token 0, into 1024-token sequences. Return the pieces with an ``ids`` checksum."""
    tokenizer = ByteLevelBpe.from_file(resolve_vocabulary_path(TOKENIZER))
    pieces = pack_by_retrieval(
        documents, tokenizer, SEQUENCE_TOKENS, end_id=0
    ).withColumn("ids_crc32", F.crc32("ids"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "relevance",
        "ids",
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read the page captures back."""
    archive_dir = new_work_folder(spark, "archives")
    records = warc.build_page_records(
        LandedTables(spark, folder).read("pages"), datetime.now(UTC)
    )
    warc.write_archives(warc.split_payloads(records), archive_dir)
    return warc.extract_page_captures(warc.read_archives(spark, archive_dir))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five inner products for every 50th vector, with components floored to multiples of 1/256."""
    vectors = filter_valid_vectors(
        LandedTables(spark, folder).read("embeddings"), "double"
    )
    quantized = vectors.selectExpr(
        "vec_id", "transform(vector, x -> floor(256 * x)) AS embedding"
    )
    return exact_top_k(quantized, quantized.filter(_IS_QUERY), _NEIGHBOURS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` quarter."""
    documents = LandedTables(spark, folder).read("documents")
    held_out = _is_held_out(4, 2)
    model = QualityModel.fit(documents, quality_labels(spark, folder).filter(~held_out))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content with a model trained on synthetic pages and pages labelled from their markup."""
    pages = LandedTables(spark, folder).read("pages")
    model = ContentModel.fit(
        generate_synthetic_pages(spark).union(label_pages_from_markup(pages))
    )
    return model.extract(pages).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "confidence"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near duplicates, linking documents whose word trigrams have a Jaccard similarity of at least 85%."""
    documents = LandedTables(spark, folder).read("documents")
    return cluster_near_duplicates(
        documents, MinHashScheme(shingle_words=3, percent=85)
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language with a model trained without the ``held_out`` third."""
    documents = LandedTables(spark, folder).read("documents")
    held_out = _is_held_out(3, 1)
    model = LanguageModel.fit(
        documents.filter(~held_out),
        read_pieces(resolve_vocabulary_path(MULTILINGUAL_PIECES)),
    )
    return model.identify(documents).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_by_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours by cosine for every 50th vector, with probes tuned to 98% measured recall."""
    embeddings = LandedTables(spark, folder).read("embeddings")
    index = CosineIndex(embeddings)
    return index.nearest(
        embeddings.filter(_IS_QUERY), _NEIGHBOURS, index.probes_for(0.98, _NEIGHBOURS)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document's tokens in the packed training sequences."""
    return training_pieces(LandedTables(spark, folder).read("documents")).drop("ids")


def rotated_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation from every participant's perspective, as text and as token ids with a loss mask."""
    dialogues = render_perspectives(LandedTables(spark, folder).read("conversations"))
    return with_token_masks(
        dialogues, ByteLevelBpe.from_file(resolve_vocabulary_path(TOKENIZER))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return training_mix(LandedTables(spark, folder).read("documents")).decisions()


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per language, pairwise vocabulary divergence between sources and each one's 50 most distinctive terms."""
    return DivergenceAudit().report(LandedTables(spark, folder).read("documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    codec = BpeCodec.from_file(resolve_vocabulary_path(RANKS))
    decoded = codec.decode(codec.encode(LandedTables(spark, folder).read("documents")))
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return decoded.select("doc_id", "n_tokens", *digests)


def verify_against_manifest(
    documents: DataFrame, candidate_text_column: str
) -> DataFrame:
    """Build a Merkle manifest of ``documents`` and verify each row's ``candidate_text_column`` against it."""
    metadata_columns = ("doc_id", "source", "lang", "n_chars")
    candidate_hash = {"presented": row_hash([*metadata_columns, candidate_text_column])}
    entries = verified(
        MerkleManifest([*metadata_columns, "text"]).entries(documents, candidate_hash),
        "presented",
    )
    siblings_expr = (
        "array_join(flatten(transform(proof, step -> step.before || step.after)), '')"
    )
    return entries.selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        f"sha2({siblings_expr}, 256) AS proof_sha256",
        "folded_root",
        "verified",
    )
