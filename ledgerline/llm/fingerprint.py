"""Order-independent document fingerprints by a homomorphic multiset hash.

A text is a multiset of paragraphs.  Each paragraph is hashed to a wide vector
of numbers, and the vectors are added modulo powers of two.  So equal multisets
have equal fingerprints in any order, and a paragraph is inserted or deleted by
adding or subtracting its vector.

The vector has two parts: four 60-bit numbers hashed from the whole paragraph,
which tell texts apart, and 120 counters of 30 bits that count, for each bit of
a hash, the short runs of words having it.  A run starts at each word, so a word
put in or left out changes only the runs around it.  The counters' distance from half the
runs behaves like random signs, so products of two fingerprints estimate how
many runs the texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.ordering import running_totals
from ledgerline.llm.texts import id_and_text, read_corpus
from ledgerline.session import WorkTables

# At each word, group 1 is the run that starts there: at most three words of one paragraph.
RUN_PATTERN = r"(?=([^ \n]++(?: ++[^ \n]++){0,2}))[^ \n]++"
MODULUS_MASK = (1 << 60) - 1
# A text of two gigabytes, the most that a cell holds, has fewer words than a counter can count.
COUNTER_BITS = 30
COUNTER_MASK = (1 << COUNTER_BITS) - 1
# The highest bit of both counters in a number.
COUNTER_TOPS = 1 << 29 | 1 << 59
# Hashes are first counted in blocks, with ten narrow counters of six bits in a number.
NARROW_BITS = 6
NARROW_MASK = BLOCK_RUNS = (1 << NARROW_BITS) - 1
NARROW_FEET = sum(1 << i for i in range(0, 60, NARROW_BITS))
DIGESTS = 4
# Positions 0 to 3 hold the paragraph digests, 4 the number of runs, the rest 60 times two counters.
COUNTERS = 60
WIDTH = DIGESTS + 1 + COUNTERS


def text_vector(text: Column) -> Column:
    """The summed vector of a text as an array of 65 longs."""
    paragraphs = F.split(text, "\n")
    digests = F.aggregate(
        paragraphs, F.array(*[F.lit(0).cast("long")] * DIGESTS),
        lambda total, p: F.transform(total, lambda t, i: (t + F.xxhash64(i, p).bitwiseAND(F.lit(MODULUS_MASK))).bitwiseAND(F.lit(MODULUS_MASK))))
    runs = F.regexp_extract_all(text, F.lit(RUN_PATTERN), F.lit(1))
    # The lambda binds the runs, which would else be extracted again for each block of them.
    counted = F.transform(F.array(runs), lambda known: F.concat(
        F.array(F.size(known).cast("long")), _bit_counters(known, 1), _bit_counters(known, 2)))[0]
    return F.concat(digests, counted)


def _bit_counters(runs: Column, salt: int) -> Column:
    """How many runs have each of 60 hash bits: 30 longs, number i with the counters of bits i and i + 30."""
    def every_sixth(hashes: Column, i: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + F.call_function(
            "shiftrightunsigned", h, F.lit(i)).bitwiseAND(F.lit(NARROW_FEET)))

    def narrow(block: Column) -> Column:
        hashes = F.array(F.transform(block, lambda r: F.xxhash64(F.lit(salt), r)))
        return F.transform(hashes, lambda h: F.array(*[every_sixth(h, i) for i in range(NARROW_BITS)]))[0]

    def wide(counts: Column, i: int) -> Column:
        parts = [F.shiftleft(F.shiftright(counts[bit % NARROW_BITS], bit - bit % NARROW_BITS).bitwiseAND(F.lit(NARROW_MASK)), bit - i)
                 for bit in (i, i + COUNTER_BITS)]
        return parts[0] + parts[1]

    def add(total: Column, more: Column) -> Column:
        # The top bits are added without carry, so that no counter runs over into the next.
        return (total.bitwiseAND(F.lit(MODULUS_MASK ^ COUNTER_TOPS)) + more).bitwiseXOR(total.bitwiseAND(F.lit(COUNTER_TOPS)))

    starts = F.sequence(F.lit(1), F.greatest(F.size(runs), F.lit(1)), F.lit(BLOCK_RUNS))
    blocks = F.transform(starts, lambda start: narrow(F.slice(runs, start, F.lit(BLOCK_RUNS))))
    return F.aggregate(blocks, F.array(*[F.lit(0).cast("long")] * COUNTER_BITS), lambda total, counts: F.zip_with(
        total, F.array(*[wide(counts, i) for i in range(COUNTER_BITS)]), add))


def add_vectors(a: Column, b: Column, sign: int = 1) -> Column:
    """Vector of the joint multiset, or with ``sign`` -1 of the first without the second.

    Counters are added one by one, as their sums may not run over into the next.
    """
    def entry(x: Column, y: Column) -> Column:
        parts = [(F.shiftright(x, s).bitwiseAND(F.lit(COUNTER_MASK)) + sign * F.shiftright(y, s).bitwiseAND(F.lit(COUNTER_MASK)))
                 .bitwiseAND(F.lit(COUNTER_MASK)) * F.lit(1 << s) for s in (0, COUNTER_BITS)]
        return parts[0] + parts[1]

    plain = F.zip_with(F.slice(a, 1, DIGESTS + 1), F.slice(b, 1, DIGESTS + 1),
                       lambda x, y: (x + sign * y).bitwiseAND(F.lit(MODULUS_MASK)))
    return F.concat(plain, F.zip_with(F.slice(a, DIGESTS + 2, COUNTERS), F.slice(b, DIGESTS + 2, COUNTERS), entry))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word runs that two texts have in common, 0 to 1, from their vectors.

    Equal vectors give 1.  The error is about 0.1 for texts that share nothing.
    """
    def signs(vector: Column, value: Column, shift: int) -> Column:
        return 2.0 * F.shiftright(value, shift).bitwiseAND(F.lit(COUNTER_MASK)) - F.element_at(vector, DIGESTS + 1)

    def products(x: Column, y: Column, of_x: Column, of_y: Column) -> Column:
        return F.aggregate(F.zip_with(F.slice(x, DIGESTS + 2, COUNTERS), F.slice(y, DIGESTS + 2, COUNTERS), lambda p, q:
            signs(of_x, p, 0) * signs(of_y, q, 0) + signs(of_x, p, COUNTER_BITS) * signs(of_y, q, COUNTER_BITS)),
            F.lit(0.0), lambda total, p: total + p)

    common, both = products(a, b, a, b), products(a, a, a, a) + products(b, b, b, b)
    estimate = F.when(both > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), 2 * common / both))).otherwise(0.0)
    return F.when(a == b, F.lit(1.0)).otherwise(estimate)


def fingerprint_text(vector: Column) -> Column:
    """A vector as text: 15 hex digits for each number."""
    return F.array_join(F.transform(vector, lambda v: F.lpad(F.lower(F.hex(v)), 15, "0")), "")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, vector, fingerprint) for every row; null texts count as empty."""
    found = id_and_text(docs, id_col, text_col).select("doc_id", text_vector(F.col("text")).alias("vector"))
    return found.select("doc_id", "vector", fingerprint_text(F.col("vector")).alias("fingerprint"))


def next_documents(docs: DataFrame, work: WorkTables) -> DataFrame:
    """For each distinct (doc_id, text_key): n_chars and the keys of the document before, by
    ascending id, with that one's length.  The first document follows the last."""
    known = docs.filter("doc_id is not null").select("doc_id", "text_key", F.char_length("text").cast("long").alias("n_chars"))
    known = known.distinct().withColumn("one", F.lit(1))
    placed = work.save(running_totals(known, [F.col("doc_id"), F.col("text_key")], {"place": "one"}, work), "places")
    count = placed.count()
    before = placed.select(F.col("doc_id").alias("before_id"), F.col("text_key").alias("before_key"),
                           F.col("n_chars").alias("before_chars"), ((F.col("place") + 1) % max(count, 1)).alias("place"))
    return work.save(placed.join(before, "place").drop("place", "one"), "neighbours")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it.

    The edit replaces the last quarter of the characters by the start of the
    next document.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.  Rows without a doc_id have
    no next document and are left out.
    """
    work = WorkTables(spark, "fingerprints")
    docs = id_and_text(read_corpus(spark, tables_dir), "doc_id", "text").withColumn("text_key", F.xxhash64("text"))
    neighbours = next_documents(docs, work)
    vectors = docs.withColumn("vector", text_vector(F.col("text")))
    placed = vectors.join(neighbours, ["doc_id", "text_key"])
    following = placed.select(
        F.col("before_id").alias("doc_id"), F.col("before_key").alias("text_key"), F.col("vector").alias("next_vector"),
        F.expr("substring(text, 1, cast(before_chars div 4 as int))").alias("head")).dropDuplicates(["doc_id", "text_key"])
    edited = F.concat(F.expr("substring(text, 1, cast(n_chars - n_chars div 4 as int))"), F.col("head"))
    joined = (placed.select("doc_id", "text_key", "text", "n_chars", "vector").join(following, ["doc_id", "text_key"])
              .select("doc_id", "n_chars", "vector", "next_vector", edited.alias("edited"))
              .withColumn("edited_vector", text_vector(F.col("edited"))))
    return joined.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("vector")).alias("fingerprint"), fingerprint_text(F.col("edited_vector")).alias("edited_fingerprint"),
        likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
        likeness(F.col("vector"), F.col("next_vector")).alias("near_next"))
