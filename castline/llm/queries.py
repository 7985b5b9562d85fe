"""Queries that run the operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, char_length, col, crc32, sha2, size

from castline.llm import (
    byte_bpe,
    chat,
    exact_search,
    jaccard_join,
    language_id,
    nearest_neighbours,
    packing,
    quality,
)
from castline.llm.html_extraction import extract_main_text
from castline.llm.token_counts import count_tokens
from castline.llm.words import tokenizer_path
from castline.sources.tables import read_table

CONTEXT_TOKENS = 4096
SEQUENCE_CAPACITY = packing.SequenceCapacity(tokens=2048)
END_OF_DOCUMENT_ID = 0


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model")
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = language_id.train_language_model(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    ranks_path = tokenizer_path("byte_bpe_50k.tiktoken")
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks_path),
        ranks_path,
    )
    return decoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text, with a loss mask over the assistant turns."""
    return chat.format_chats(
        chat.turns_to_events(read_table(spark, data_dir, "conversations"))
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of near duplicates."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", char_length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the approximate top 5 neighbours by cosine similarity for every 50th `vec_id`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    settings = nearest_neighbours.IndexSettings(k=5)
    index = nearest_neighbours.build_index(embeddings, settings)
    return nearest_neighbours.search_index(
        index, embeddings.filter(col("vec_id") % 50 == 0), settings.k
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each chunk a sequence and offset. Token ids are replaced with a checksum to avoid shuffling them."""
    return packing.pack_chunks(
        _pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_CAPACITY,
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packed training sequences, including their token ids."""
    chunks = _pieces(read_table(spark, data_dir, "documents"))
    return packing.assemble_sequences(packing.pack_chunks(chunks, SEQUENCE_CAPACITY))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out a fifth of the labels to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = quality.train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for every 50th `vec_id`, quantised in steps of 1/64."""
    terms = exact_search.quantised_terms("embedding", 64).alias("terms")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", terms)
    return exact_search.top_k_by_inner_product(
        vectors.filter(col("vec_id") % 20 == 0), vectors, 20
    )


def _pieces(docs: DataFrame) -> DataFrame:
    return packing.tokenize_and_chunk(
        docs, tokenizer_path("word_bpe_49k.json"), SEQUENCE_CAPACITY, END_OF_DOCUMENT_ID
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
