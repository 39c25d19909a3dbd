"""License notices in running text, found by MinHash and checked exactly.

A notice template and the text are cut into word shingles, and the text's shingles
into overlapping windows, so that every stretch as long as a template lies whole in
one of them.  A band is one MinHash row: it retrieves a template for each window that
holds the template's smallest shingle under that row's hash.  A stretch that holds a
share c of a template's shingles is missed by all b bands with chance (1 - c)**b at
most, once in 390,000 for c = 0.8 and b = 8.  The stretch of the template's length
around the shared shingle is then compared with the template shingle by shingle.
Phrases that decide between licenses with like wording, such as a version, must be
there whole.  Everything here is Spark SQL.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retentio.llm.common import stored
from retentio.llm.license_notices import common_notices

MOST_TEMPLATES = 5000
#: Windows start this many shingles apart, or as many as the longest template has.
LEAST_STEP = 2048


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates as a table (license_id, text, deciding)."""
    license_id, text, deciding = zip(*common_notices())
    return spark.createDataFrame(pa.table({
        "license_id": license_id, "text": text, "deciding": pa.array(deciding, pa.list_(pa.string()))}))


def word_array(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")


def shingles(words: Column, size: int) -> Column:
    """A 64-bit hash for each run of ``size`` words, in order; empty if there are fewer.

    ``words`` must be a column by itself: an expression would be worked out anew for each run.
    """
    places = F.sequence(F.lit(1), F.size(words) - (size - 1))
    return F.when(F.size(words) >= size, F.transform(
        places, lambda i: F.xxhash64(*(F.element_at(words, (i + k).cast("int")) for k in range(size))))).otherwise(
        F.array().cast("array<bigint>"))


def template_minima(known: DataFrame, bands: int) -> DataFrame:
    """Per template and band: its smallest shingle, the place of it, and the length of the longest template."""
    rows = known.select("template", "wanted", F.explode(F.sequence(F.lit(1), F.lit(bands))).alias("band"))
    least = F.array_min(F.transform("wanted", lambda h: F.struct(F.xxhash64(h, F.col("band")).alias("order"),
                                                                 h.alias("shingle"))))
    longest = known.agg(F.max(F.size("wanted"))).first()[0] or 0
    return (rows.withColumn("shingle", least["shingle"])
            .select("template", "shingle", (F.array_position("wanted", F.col("shingle")) - 1).alias("place"))
            .distinct().coalesce(1).withColumn("longest", F.lit(longest)))


def text_windows(hashes: DataFrame, step: int) -> DataFrame:
    """Each text's ``hashes`` as rows (id, row, base, window): 2 * ``step`` shingles from every ``step``-th on."""
    bases = F.sequence(F.lit(0), F.greatest(F.size("hashes") - 1, F.lit(0)), F.lit(step))
    return hashes.where(F.size("hashes") > 0).select("id", "row", F.explode(F.transform(bases, lambda b: F.struct(
        b.alias("base"), F.slice("hashes", b + 1, 2 * step).alias("window")))).alias("cut")).select("id", "row", "cut.*")


def scan(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         shingle_words: int = 3, bands: int = 8, percent: int = 80) -> DataFrame:
    """Windows of each text that hold at least ``percent`` % of a template's shingles.

    Returns id, license_id, start_word (from 0), n_words and containment.  A license
    may have several templates; of its overlapping windows the one with most of a
    template's shingles, then the first, is returned.  If ``templates`` has a column
    ``deciding`` (phrases), a window must also hold every shingle of these phrases.
    Templates with fewer words than a shingle, and null or empty texts, match
    nothing.  At most 5,000 templates are accepted, because each task holds them.
    """
    phrases = F.col("deciding") if "deciding" in templates.columns else F.array().cast("array<string>")
    known = stored(
        templates.select("license_id", word_array(F.col("text")).alias("words"),
                         F.transform(F.coalesce(phrases, F.array()), word_array).alias("phrases"))
        .select("license_id", shingles(F.col("words"), shingle_words).alias("wanted"),
                F.flatten(F.transform("phrases", lambda p: shingles(p, shingle_words))).alias("needed"))
        .where(F.size("wanted") > 0).coalesce(1).withColumn("template", F.monotonically_increasing_id()), "templates")
    minima = stored(template_minima(known, bands), "template-minima")
    found = minima.select("shingle", "longest").distinct().limit(MOST_TEMPLATES * bands + 1).collect()
    if len(found) > MOST_TEMPLATES * bands:
        raise ValueError(f"more than {MOST_TEMPLATES} templates")
    keys, step = [r.shingle for r in found], max([LEAST_STEP, *(r.longest for r in found)])

    hashes = (docs.select(docs[id_col].alias("id"), F.monotonically_increasing_id().alias("row"),
                          word_array(docs[text_col]).alias("words"))
              .select("id", "row", shingles(F.col("words"), shingle_words).alias("hashes")))
    hits = text_windows(hashes, step).select("id", "row", "base", "window", F.explode(F.filter(
        F.transform("window", lambda h, i: F.when(h.isin(keys), F.struct(i.alias("at"), h.alias("shingle")))),
        lambda x: x.isNotNull())).alias("hit")).select("id", "row", "base", "window", "hit.*")

    # A stretch that starts before the text is moved to its start; others belong to the window they start in.
    first = F.col("at") - F.col("place")
    near = (hits.join(minima.drop("longest"), "shingle")
            .withColumn("first", F.when(F.col("base") == 0, F.greatest(first, F.lit(0))).otherwise(first))
            .where(F.col("first").between(0, step - 1)).join(known, "template")
            .withColumn("stretch", F.slice("window", F.col("first").cast("int") + 1, F.size("wanted"))))
    shared = F.size(F.array_intersect("wanted", "stretch"))
    matches = (near.where(F.size(F.array_except("needed", "stretch")) == 0)
               .select("id", "row", "license_id", (F.col("base") + F.col("first")).cast("int").alias("start_word"),
                       (F.size("wanted") + shingle_words - 1).alias("n_words"), shared.alias("shared"),
                       (shared / F.size(F.array_distinct("wanted"))).alias("containment"))
               .where(F.col("containment") >= percent / 100).distinct())
    order = Window.partitionBy("id", "row", "license_id").orderBy("start_word", "n_words")
    covered = F.max(F.col("start_word") + F.col("n_words")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = (F.col("start_word") >= F.coalesce(covered, F.lit(0))).cast("int")
    return (matches.withColumn("run", fresh)
            .withColumn("run", F.sum("run").over(order)).groupBy("id", "row", "license_id", "run")
            .agg(F.max(F.struct("shared", "containment", (-F.col("start_word")).alias("back"), "n_words")).alias("best"))
            .select("id", "license_id", (-F.col("best.back")).alias("start_word"), "best.n_words", "best.containment"))
