"""Queries that run each operator with production settings on a full table in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Long outputs are also returned as SHA-256 digests, so runs are cheap to compare.
"""

import os
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.bpe.coding import encode_and_decode
from meterworks.llm.bpe.vocabulary import Vocabulary, load_vocabulary
from meterworks.llm.contamination.leaks import flag_contamination
from meterworks.llm.documents import held_out, sanitize_text
from meterworks.llm.language import fit_language_model, identify_languages
from meterworks.llm.near_copies.simhash import find_near_duplicate_groups
from meterworks.llm.neighbours.descent import build_index
from meterworks.llm.neighbours.recall import search_to_recall
from meterworks.llm.pages.extraction import extract_main_text
from meterworks.llm.pii.spans import find_pii
from meterworks.llm.quality.attention import AttentionNetwork
from meterworks.llm.quality.classifier import fit_quality_model, score_quality
from meterworks.llm.repeats.removal import remove_repeated_passages
from meterworks.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from meterworks.sources.files import SharedPath
from meterworks.sources.tables import load_table, create_small_dataframe, table_path

VOCABULARY_FILE = "byte_bpe_50k.json"
QUERY_EVERY = 20

# PII kinds that are detected by format alone, without a context keyword.
BASE_KINDS = ("email", "ip", "card", "phone")

SITE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# Applied when no site rule matches: ads, spam, gambling, adult content, pharma, logins, downloads.
BLOCKED_PATTERNS = (
    *("||ads^", "||adserver^", "/ads/", "||spam^"),
    *("^casino^", "^poker^", "^bets^"),
    *("||adult^", "^porn^", "^xxx^"),
    *("^pills^", "^viagra^"),
    *("/wp-admin/", "/wp-login.php^", ".exe|", ".zip|"),
)

# A task reads at least one row group, so a single file up to this size would use only one core.
_ROW_GROUP_BYTES = 128 * 2**20

_ASCII_LOWER_SQL = f"translate({{}}, '{ascii_uppercase}', '{ascii_lowercase}')"


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    tokenized = tokenize_round_trip(
        read_table(spark, data_dir, "documents"), load_default_vocabulary()
    )
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours (excluding self) of each vector with an id divisible by 20."""
    vectors = load_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return search_to_recall(queries, vectors, build_index(vectors))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict for each page's URL and the matching site rule, if any."""
    sites = create_small_dataframe(
        spark, "verdict string, host string, path string", SITE_RULES
    )
    patterns = create_small_dataframe(spark, "pattern string", zip(BLOCKED_PATTERNS))
    rules = compile_site_rules(sites).union(
        compile_pattern_rules(patterns.withColumn("verdict", F.lit(BLOCK)))
    )
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url", "pattern")


_BLOCKED = "|".join(
    re.escape(pattern)
    .replace(r"\|\|", r"://([^/?#]*\.)?")
    .replace(r"\^", "([^a-z0-9]|$)")
    .replace(r"\|", "$")
    for pattern in BLOCKED_PATTERNS
)
URL_VERDICTS_SQL = f"""
WITH sites(verdict, site, prefix) AS (VALUES {", ".join(map(str, SITE_RULES))}),
parts AS (
    SELECT row_number() OVER () AS row_no, page_id, url,
        {_ASCII_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, site || prefix AS rule,
    coalesce(verdict, if(regexp_matches(url, '(?i){_BLOCKED}'), 'block', 'allow')) AS verdict
FROM parts LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for ``BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate words removed per document and a digest of the rest."""
    normalized_text = F.trim(
        F.regexp_replace(sanitize_text("kept_text"), r"[\x09-\x0D]\s*| \s+", " ")
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, md5(string_agg(word, ' ') OVER ahead), NULL) AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats
    FROM windows),
kept AS (
    SELECT row_no, word, place FROM judged
    WINDOW behind AS (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING)
    QUALIFY bool_or(repeats) OVER behind IS NOT TRUE)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM docs) LEFT JOIN kept USING (row_no)
GROUP BY row_no, doc_id, n_words
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with the benchmark, and which items match."""
    docs = read_table(spark, data_dir, "documents")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return flag_contamination(docs, load_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


_TERMS_SQL = rf"""regexp_extract_all(
    {_ASCII_LOWER_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
BENCHMARK_LEAKS_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_TERMS_SQL} AS words FROM documents),
items AS (
    SELECT *, least(len(words), 10) AS size
    FROM (SELECT item_id, {_TERMS_SQL} AS words FROM benchmark)),
sought AS (
    SELECT item_id, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) w
    FROM items WHERE size > 0),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs),
windows AS MATERIALIZED (
    SELECT row_no, i, size, (list(word) OVER ten)[1:size] AS w
    FROM placed, (SELECT DISTINCT size FROM sought)
    WINDOW ten AS (PARTITION BY row_no, size ORDER BY i ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)),
hits AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(i, i + size)) AS place
    FROM windows JOIN sought USING (size, w))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model fitted on the training split."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), build_quality_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def build_quality_model(spark: SparkSession, data_dir: str) -> AttentionNetwork:
    """Train the quality classifier on the documents in ``data_dir``, excluding held-out labels."""
    labels = load_table(spark, data_dir, "labels").filter(~held_out())
    return fit_quality_model(load_table(spark, data_dir, "documents"), labels)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def tokenize_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and digests of the token ids and the decoded text."""
    summary_columns = {
        "n_tokens": _array_size(F.col("token_ids")),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        encode_and_decode(docs, vocabulary).withColumns(summary_columns).drop("decoded")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a text table, repartitioning it across all cores if it is a single small file."""
    df = load_table(spark, data_dir, name)
    if SharedPath(spark, table_path(data_dir, name)).is_file_within(_ROW_GROUP_BYTES):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def _array_size(array: Column) -> Column:
    return F.size(array).cast("long")
