"""Pipelines that run the corpus operators on a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate.llm import backoff, bpe, packing, quality, repeats, token_files, urls
from tickgate.llm.embedding_duplicates import find_embedding_duplicates
from tickgate.llm.near_duplicates import find_near_duplicates
from tickgate.llm.segmenting import count_words
from tickgate.llm.subwords import SubwordModel
from tickgate.llm.tokenizing import resolve_tokenizer_path
from tickgate.operators.rows import ensure_parallelism
from tickgate.workspace import materialized, new_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2

URL_RULES = (
    urls.Rule(urls.ALLOW, "com"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)

# Gambling, drug and adult keywords. URLs containing one are labeled as blocked for training.
SPAM_WORDS = ("betting", "casino", "jackpot", "pills", "poker", "porn", "viagra", "xxx")

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<[^<>]*>"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``: documents, labels, embeddings or pages."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def score_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using leave-one-out trigram counts from the rest of the corpus."""
    return backoff.score_documents(read_table(spark, data_dir, "documents"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(documents, read_table(spark, data_dir, "labels"))
    return quality.score_quality(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page URLs as allowed or blocked, segmenting names with the pages' word counts."""
    pages = read_table(spark, data_dir, "pages")
    examples = pages.select(
        "url", "html", urls.contains_keyword(SPAM_WORDS).alias("blocked")
    )
    spam_url_text = F.when(F.col("blocked"), F.concat(*urls.extract_host_and_path()))
    corpus_text = F.concat_ws(
        " ", F.regexp_replace("html", _MARKUP_PATTERN, " "), spam_url_text
    )
    word_counts = materialized(count_words(ensure_parallelism(examples), corpus_text))
    classifier = urls.UrlClassifier.train(examples, word_counts)
    return urls.classify_urls(pages, URL_RULES, classifier)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), width=2)


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.93."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte windows that occur in an earlier document and hash the remaining bytes."""
    return repeats.remove_duplicate_spans(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through streaming BPE and hash the token IDs and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe.encode_documents(
        ensure_parallelism(read_table(spark, data_dir, "documents")), tokenizer_path
    )
    passthrough_cols = ["doc_id", "n_tokens", "ids_sha256"]
    hashed = encoded.withColumn("ids_sha256", F.sha2("ids", 256))
    decoded = bpe.decode_documents(hashed, tokenizer_path, passthrough_cols)
    return decoded.select(
        *passthrough_cols, F.sha2("text", 256).alias("decoded_sha256")
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, using local search to reduce their number."""
    return build_packed_pieces(read_table(spark, data_dir, "documents"))


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token IDs as compressed planes, then read them back and summarize each document."""
    path = new_scratch_folder(spark, "tokens").path
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, path, resolve_tokenizer_path(WORD_TOKENIZER), WORD_END_ID
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def train_quality_model(documents: DataFrame, labels: DataFrame) -> SubwordModel:
    """Train the quality classifier, holding out about 25% of the labels."""
    return quality.train_classifier(documents, labels.filter(~_is_held_out()))


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in a training sequence and its token ID checksum."""
    pieces = packing.tokenize_into_pieces(
        ensure_parallelism(documents),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        BYTE_END_ID,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
