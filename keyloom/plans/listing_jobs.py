"""Listing text jobs: cleaning, tokens, n-grams, vocabulary, MinHash signatures,
term-query search, near-duplicate pairs and title distances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions import text as tx
from keyloom.operators import graph as g
from keyloom.operators import relational as rel
from keyloom.operators import similarity as sim
from keyloom.plans.common import built_once, output_dir, table
from keyloom.sources import files
from keyloom.sources.tables import LISTING_PAIRS, table_path

# Stop words of the description tokens (separator-normalised form).
DESCRIPTION_STOP_WORDS = ("the", "a", "and", "with", "near", "of", "in", "to", "for", "is")
# Stop words of the record-text tokens used for similarity search.
RECORD_STOP_WORDS = ("the", "a", "and", "with", "near", "of", "in", "to", "for", "is",
                     "our", "your", "el", "la", "de", "le")
RECORD_COLUMNS = ("title", "description", "color", "property_type")


def listing_title_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "listings").select(
        "listing_id", tx.clean_title(F.col("title")).alias("clean_title"))


def listing_description_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "listings").select(
        "listing_id", tx.clean_description(F.col("description")).alias("clean_description"))


def record_texts(listings: DataFrame) -> DataFrame:
    return listings.select("listing_id", tx.record_text(RECORD_COLUMNS).alias("record_text"))


def listing_record_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return record_texts(table(spark, base_dir, "listings"))


def whitespace_token_table(listings: DataFrame) -> DataFrame:
    return record_texts(listings).select(
        "listing_id", tx.whitespace_tokens(F.col("record_text")).alias("tokens"))


def listing_whitespace_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return whitespace_token_table(table(spark, base_dir, "listings"))


def filtered_token_table(listings: DataFrame, stop_words: Sequence[str] = RECORD_STOP_WORDS
                         ) -> DataFrame:
    return whitespace_token_table(listings).select(
        "listing_id", tx.without_stop_words(F.col("tokens"), stop_words).alias("filtered"))


def listing_stop_word_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    return filtered_token_table(table(spark, base_dir, "listings"))


def vocabulary_job(spark: SparkSession, listings: DataFrame, min_df: int = 10,
                   vocab_size: int = 1_000_000, out_path: str | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Fit and store the vocabulary; return ``(vocabulary, term counts)``.

    The vocabulary is written to ``<out>/vocabulary`` and read back, so later
    queries reuse the fitted terms instead of refitting.
    """
    out = output_dir(spark, "listing_vocabulary", out_path)
    files.write_parquet(record_term_counts(listings), f"{out}/all_terms")
    counts = spark.read.parquet(f"{out}/all_terms")
    vocab = sim.fit_vocabulary(counts, "listing_id", min_df, vocab_size)
    files.write_parquet(vocab, f"{out}/vocabulary")
    stored = spark.read.parquet(f"{out}/vocabulary")
    return stored, sim.vocabulary_counts(counts, stored).select("listing_id", "term", "count")


def record_term_counts(listings: DataFrame, stop_words: Sequence[str] = RECORD_STOP_WORDS
                       ) -> DataFrame:
    """Occurrences of every filtered record-text token per listing.

    Tokens are exploded first and stop words dropped with a plain ``isin``
    filter; order does not matter for counts, so no per-array function runs.
    """
    toks = whitespace_token_table(listings).select("listing_id",
                                                   F.explode("tokens").alias("term"))
    drop = F.lower(F.col("term")).isin([w.lower() for w in stop_words]) | \
        F.col("term").isin("0", "")
    return toks.where(~drop).groupBy("listing_id", "term").agg(F.count(F.lit(1)).alias("count"))


def listing_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return vocabulary_job(spark, table(spark, base_dir, "listings"))[1]


def signature_job(spark: SparkSession, listings: DataFrame, num_hashes: int = 3, seed: int = 42,
                  out_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit the vocabulary, then store term sets and MinHash signatures under
    ``out``; return ``(term_sets, signatures)`` read back from storage."""
    out = output_dir(spark, "listing_signatures", out_path)
    _, counts = vocabulary_job(spark, listings, out_path=out)
    files.write_parquet(counts.select("listing_id", "term"), f"{out}/term_sets")
    term_sets = spark.read.parquet(f"{out}/term_sets")
    files.write_parquet(sim.minhash_signatures(term_sets, "listing_id", num_hashes, seed),
                        f"{out}/signatures")
    return term_sets, spark.read.parquet(f"{out}/signatures")


def listing_minhash_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    return signature_job(spark, table(spark, base_dir, "listings"))[1]


def term_index(spark: SparkSession, listings: DataFrame, index_path: str | None = None) -> str:
    """Folder with the vocabulary, signatures and term sets of ``listings``, built once.

    Later searches over the same listings fit and sign nothing.
    """
    columns = listings.select("listing_id", *RECORD_COLUMNS)

    def build(path: str) -> None:
        term_sets, _ = signature_job(spark, columns, out_path=path)
        files.write_parquet(term_sets.repartitionByRange("term").sortWithinPartitions("term"), f"{path}/by_term")
        files.write_parquet(sim.set_sizes(term_sets, "listing_id"), f"{path}/sizes")

    return built_once(spark, "listing-term-index", columns, build, index_path)


def nearest_terms_job(spark: SparkSession, listings: DataFrame, terms: Sequence[str], k: int = 4,
                      index_path: str | None = None) -> DataFrame:
    """The listings nearest to ``terms``; reads only the parts of the index that hold them."""
    path = term_index(spark, listings, index_path)
    return sim.nearest_by_terms(spark.read.parquet(f"{path}/by_term"), terms, "listing_id", k,
                                spark.read.parquet(f"{path}/sizes"))


def category_searches_job(spark: SparkSession, listings: DataFrame, k: int = 4,
                          index_path: str | None = None) -> DataFrame:
    """The ``k`` listings nearest to each colour and property type that occur together.

    Both texts are trimmed and lower-cased, and searched as terms where the vocabulary has them.
    """
    path = term_index(spark, listings, index_path)
    term_sets = spark.read.parquet(f"{path}/by_term")
    searches = listings.select(*[F.lower(F.trim(c)).alias(c) for c in ("color", "property_type")]).dropna().distinct()
    query = F.struct("color", "property_type")
    known = (searches.select(query.alias("query"), F.explode(F.array("color", "property_type")).alias("term"))
             .join(spark.read.parquet(f"{path}/vocabulary").select("term"), "term", "left_semi")
             .groupBy("query").agg(F.sort_array(F.collect_set("term")).alias("terms")))
    found = sim.nearest_by_term_sets(term_sets, spark.read.parquet(f"{path}/sizes"), known, "listing_id", k=k)
    return found.select("query.*", "rank", "listing_id", "distance")


def listing_category_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_searches_job(spark, table(spark, base_dir, "listings"))


def listing_nearest_by_terms(spark: SparkSession, base_dir: str,
                             terms: Sequence[str] = ("pool", "sauna"), k: int = 4) -> DataFrame:
    return nearest_terms_job(spark, table(spark, base_dir, "listings"), terms, k)


def listing_near_duplicates(spark: SparkSession, base_dir: str, max_distance: float = 0.3
                            ) -> DataFrame:
    _, counts = vocabulary_job(spark, table(spark, base_dir, "listings"))
    pairs = sim.near_duplicates(counts.select("listing_id", "term"), "listing_id", max_distance)
    return pairs.select(F.col("listing_id_a").alias("listing_a"),
                        F.col("listing_id_b").alias("listing_b"), "distance")


def listing_duplicate_clusters(spark: SparkSession, base_dir: str, max_distance: float = 0.3
                               ) -> DataFrame:
    """Groups of listings joined by near-duplicate pairs (directly or through
    others): the same property listed on several channels. Every listing
    with a vocabulary term appears; one without a near duplicate is its own
    cluster. The cluster id is its smallest listing id."""
    _, counts = vocabulary_job(spark, table(spark, base_dir, "listings"))
    terms = counts.select("listing_id", "term")
    pairs = sim.near_duplicates(terms, "listing_id", max_distance)
    edges = pairs.select(F.col("listing_id_a").alias("src"), F.col("listing_id_b").alias("dst"))
    ids = terms.select(F.col("listing_id").alias("id")).distinct()
    comps = g.connected_components(edges, ids)
    return comps.select(F.col("id").alias("listing_id"), F.col("component").alias("cluster"),
                        F.col("component_size").alias("cluster_size"))


def description_tokens(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("description").isNotNull()).select(
        "listing_id",
        tx.normalized_tokens(F.col("description"), DESCRIPTION_STOP_WORDS, "_").alias("tokens"))


def listing_normalized_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return description_tokens(table(spark, base_dir, "listings"))


def listing_word_ngram_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return description_tokens(table(spark, base_dir, "listings")).select(
        "listing_id", tx.ngram_range(F.col("tokens"), 3, "_").alias("ngrams"))


def listing_word_shingles(spark: SparkSession, base_dir: str) -> DataFrame:
    return description_tokens(table(spark, base_dir, "listings")).select(
        "listing_id", tx.shingles(F.col("tokens"), 3, "_").alias("shingles"))


def listing_title_char_ngrams(spark: SparkSession, base_dir: str) -> DataFrame:
    return (table(spark, base_dir, "listings").where(F.col("title").isNotNull())
            .select("listing_id", tx.char_ngrams(F.col("title"), 3).alias("ngrams")))


def title_distance_job(spark: SparkSession, pairs_path: str, out_path: str | None = None
                       ) -> DataFrame:
    """Edit distance between the two titles of every pair, published as one
    tab-separated file with a header holding all input columns plus the
    distance. Only the final write is a single task."""
    out = output_dir(spark, "listing_title_distance", out_path)
    pairs = spark.read.schema(LISTING_PAIRS).parquet(pairs_path)
    scored = pairs.withColumn("levenshtein_distance",
                              F.levenshtein("rental_heading", "listing_title"))
    files.write_delimited(scored.repartition(1), out, sep="\t")
    return scored.select("pair_id", "split", "source_listing_id", "matched_listing_id",
                         "rental_heading", "listing_title", "label", "levenshtein_distance")


def listing_title_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_distance_job(spark, table_path(base_dir, "listing_pairs"))


def folded_distance_job(spark: SparkSession, pairs: DataFrame, out_path: str | None = None
                        ) -> DataFrame:
    """Case-insensitive edit distance of translated titles (original title when
    the translation is null or empty), published as one tab-separated file."""
    out = output_dir(spark, "listing_title_distance_folded", out_path)
    scored = pairs.select(
        "pair_id",
        tx.first_non_empty(F.col("rental_heading_translated"), F.col("rental_heading"))
        .alias("heading_text"),
        tx.first_non_empty(F.col("listing_title_translated"), F.col("listing_title"))
        .alias("title_text"),
        "label")
    scored = scored.select("pair_id", "heading_text", "title_text",
                           F.levenshtein(F.lower("heading_text"), F.lower("title_text"))
                           .alias("levenshtein_distance"), "label")
    files.write_delimited(scored.repartition(1), out, sep="\t")
    return scored


def listing_title_distance_folded(spark: SparkSession, base_dir: str) -> DataFrame:
    return folded_distance_job(spark, table(spark, base_dir, "listing_pairs"))


def listing_title_cosine(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = table(spark, base_dir, "listing_pairs")
    a = tx.split_runs(tx.clean_description(F.col("rental_heading")))
    b = tx.split_runs(tx.clean_description(F.col("listing_title")))
    return pairs.select("pair_id", tx.word_count_cosine(a, b).alias("cosine"))


def listing_pair_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rel.class_counts(table(spark, base_dir, "listing_pairs"), "label")


def listing_sample_with_floor(spark: SparkSession, base_dir: str) -> DataFrame:
    listings = table(spark, base_dir, "listings").select("listing_id", "title", "latitude",
                                                          "longitude")
    return rel.sample_with_floor(listings, 0.3, 3, 42)


# Reference SQL (DuckDB) for result checks; tables are views named as the tables.
LISTING_TITLE_CLEAN_SQL = r"""
SELECT listing_id, replace(replace(title, '\', ''), '"', '') AS clean_title FROM listings
"""

LISTING_DESCRIPTION_CLEAN_SQL = r"""
SELECT listing_id,
  replace(replace(replace(replace(lower(description), '&#13;', ' '), '.', '. '), 'nbsp', ' '),
          '  ', ' ') AS clean_description
FROM listings
"""

LISTING_RECORD_TEXT_SQL = r"""
SELECT listing_id,
  regexp_replace(trim(trim(coalesce(title, '0'), ' ') || ' ' || trim(coalesce(description, '0'), ' ')
    || ' ' || trim(coalesce(color, '0'), ' ') || ' ' || trim(coalesce(property_type, '0'), ' '), ' '),
    '[.,\t]', '', 'g') AS record_text
FROM listings
"""

LISTING_PAIR_CLASS_COUNTS_SQL = """
SELECT label, count(*)::BIGINT AS count FROM listing_pairs GROUP BY 1
"""

LISTING_TITLE_CHAR_NGRAMS_SQL = """
SELECT listing_id,
  CASE WHEN length(title) < 3 THEN []::VARCHAR[] ELSE
    flatten(list_transform(range(3, length(title) + 1),
      lambda n: list_transform(range(1, length(title) - n + 2), lambda i: substring(title, i, n))))
  END AS ngrams
FROM listings WHERE title IS NOT NULL
"""

_NORMALIZED_TOKENS_SQL = r"""
SELECT listing_id, list_filter(
    list_transform(regexp_split_to_array(replace(lower(description), '_', ''), '[ \t\n\v\f\r]+'),
                   lambda p: regexp_replace(p, '[^a-z0-9]', '', 'g')),
    lambda p: p <> '' AND NOT list_contains(
      ['the', 'a', 'and', 'with', 'near', 'of', 'in', 'to', 'for', 'is'], p)) AS tokens
FROM listings WHERE description IS NOT NULL
"""

LISTING_NORMALIZED_TOKENS_SQL = _NORMALIZED_TOKENS_SQL

LISTING_WORD_SHINGLES_SQL = f"""
SELECT listing_id, CASE WHEN len(tokens) < 3 THEN []::VARCHAR[] ELSE
  list_sort(list_distinct(list_transform(range(1, len(tokens) - 1),
    lambda i: array_to_string(tokens[i:i + 2], '_')))) END AS shingles
FROM ({_NORMALIZED_TOKENS_SQL})
"""

LISTING_WORD_NGRAM_RANGE_SQL = f"""
SELECT listing_id, flatten([
  tokens,
  CASE WHEN len(tokens) < 2 THEN []::VARCHAR[] ELSE
    list_transform(range(1, len(tokens)), lambda i: array_to_string(tokens[i:i + 1], '_')) END,
  CASE WHEN len(tokens) < 3 THEN []::VARCHAR[] ELSE
    list_transform(range(1, len(tokens) - 1), lambda i: array_to_string(tokens[i:i + 2], '_')) END
  ]) AS ngrams
FROM ({_NORMALIZED_TOKENS_SQL})
"""
