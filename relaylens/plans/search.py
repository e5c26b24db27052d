"""Word search over the current notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens.operators.flatten import flatten_events
from relaylens.operators.sequence import stored
from relaylens.plans.compaction import COMPACT_EVENT_STORE_SQL, compact_event_store
from relaylens.schemas import KIND_NOTE
from relaylens.session import run_folder, use_utc
from relaylens.sources.raw import read_raw

#: Folders of a stored index; a word stands in one of them.
BUCKETS = 64
INDEX_COLUMNS = ["word", "note_id", "occurrences", "note_words", "weight"]


def words_of(text: Column) -> Column:
    """Longest runs of letters, marks and numbers of any script, lower-cased, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def note_search_index(events: DataFrame) -> DataFrame:
    """One row for every word of every note in ``events``, weighted by BM25 (k1 = 1.2, b = 0.75).

    A word counts more the fewer notes hold it, the more often it stands in the note and the
    shorter the note is.  Notes without words have no row.  Notes are spread before they are cut
    into words, so counting moves each text once and not each word with its note's id.
    """
    notes = events.where(F.col("kind") == KIND_NOTE).select(F.col("id").alias("note_id"), "content").repartition("note_id")
    notes = notes.select("note_id", words_of(F.col("content")).alias("words"))
    each = notes.select("note_id", F.size("words").cast("bigint").alias("note_words"), F.posexplode("words").alias("place", "word"))
    counted = stored(each.groupBy("word", "note_id", "note_words").agg(
        F.count(F.lit(1)).alias("occurrences"), (F.min("place") == 0).alias("is_first")), "note-words")
    # every note has one first word, which counts the notes without another shuffle
    notes_total, words_total = counted.agg(F.count_if("is_first"), F.sum("occurrences")).first()
    holding = counted.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (F.lit(notes_total) - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    length = F.col("note_words") / F.lit((words_total or 0) / max(notes_total, 1))
    often = F.col("occurrences") * 2.2 / (F.col("occurrences") + 1.2 * (0.25 + 0.75 * length))
    return counted.join(holding, "word").withColumn("weight", rarity * often).select(*INDEX_COLUMNS)


def write_search_index(index: DataFrame, path: str) -> DataFrame:
    """Writes the index, sorted by word within folders of a word's hash, and returns it as stored."""
    order = ["bucket", "word", "note_id"]
    index.withColumn("bucket", _bucket(F.col("word"))).repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("bucket").parquet(path)
    return read_search_index(index.sparkSession, path)


def read_search_index(spark: SparkSession, path: str) -> DataFrame:
    schema = "word string, note_id string, occurrences bigint, note_words bigint, weight double, bucket int"
    return spark.read.schema(schema).parquet(path)


def postings(index: DataFrame, words: list[str]) -> DataFrame:
    """Rows of a stored index for these words; only their folders are read, and of these the parts that can hold them."""
    wanted = F.lit(False)
    for word in words:
        wanted |= (F.col("bucket") == _bucket(F.lit(word))) & (F.col("word") == word)
    return index.where(wanted).select(*INDEX_COLUMNS)


def search_notes(index: DataFrame, text: str, limit: int = 20) -> DataFrame:
    """The notes that match the words of ``text`` best: ``note_id, score``, ties by note id."""
    words = index.sparkSession.range(1).select(F.array_distinct(words_of(F.lit(text)))).first()[0]
    return postings(index, words).groupBy("note_id").agg(F.sum("weight").alias("score")).orderBy(F.desc("score"), "note_id").limit(limit)


def run_note_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexes the notes a relay would serve today, so deleted ones can't be found."""
    use_utc(spark)
    index = note_search_index(compact_event_store(flatten_events(read_raw(spark, tables_dir))))
    return write_search_index(index, run_folder(spark, "note-search-index")).select(*INDEX_COLUMNS)


NOTE_SEARCH_INDEX_SQL = rf"""
WITH notes AS MATERIALIZED (SELECT id AS note_id, regexp_extract_all(lower(content), '[\p{{L}}\p{{M}}\p{{N}}]+') AS words
  FROM ({COMPACT_EVENT_STORE_SQL}) WHERE kind = 1),
f AS (SELECT word, note_id, count(*) AS occurrences, any_value(note_words) AS note_words
  FROM (SELECT note_id, len(words) AS note_words, unnest(words) AS word FROM notes) GROUP BY 1, 2),
n AS (SELECT word, count(*) AS n FROM f GROUP BY 1),
t AS (SELECT count(*) AS total, avg(len(words)) AS a FROM notes WHERE len(words) > 0)
SELECT word, note_id, occurrences, note_words,
  ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * occurrences / (occurrences + 1.2 * (0.25 + 0.75 * note_words / a)) AS weight
FROM f JOIN n USING (word) CROSS JOIN t
"""
