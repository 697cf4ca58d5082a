"""Find credentials in texts, with a random forest that removes false positives.

Any long run of letters, digits and key characters is a candidate, and so is any value
that is assigned to a word like password or token, however short it is and whatever
characters it has. Its length, how
often it changes between kinds of characters, how much of it common words cover,
whether it stands in a path or address, and the words beside it are the features of
a random forest, which is trained from labelled findings. The common words are the
most frequent ones of the documents themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NAME = r"(?:key|token|secret|passw(?:or)?d|pwd|auth|credential)"
#: What stands before a value that is assigned to a credential word, up to a quote.
_ASSIGNED = r"(?i:" + _NAME + r")[\w\-]{0,20}[\"'`]?[ \t]{0,3}[=:]{1,2}[ \t]{0,3}"
#: A quoted value goes up to its closing quote; another one up to a blank, without the marks that close a sentence or bracket.
_VALUES = [f"(?<={q})(?<={_ASSIGNED}{q})[^{q}\\n]+(?={q})" for q in "\"'`"] + [
    r"(?<=[=: \t])(?<=[=:][ \t]{0,3})(?<=" + _ASSIGNED + r")[^\s\"'`=:]\S*?(?=[.,;)\]}>\"'`]*(?:\s|$))"]
CANDIDATE = "|".join([*_VALUES, r"[A-Za-z0-9+/_\-]{16,}={0,2}"])
#: Characters kept on either side of a candidate.
CONTEXT = 40
#: How many of the documents' most frequent words make the dictionary.
DICTIONARY_WORDS = 5000
#: Keys whose form tells what they are: cloud access keys, and tokens of code hosts, chat,
#: payment and map services.
KNOWN_KEYS = r"^(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9\-]{10,}|sk_live_[A-Za-z0-9]{24,}|AIza[A-Za-z0-9_\-]{35})$"
FEATURES = ("length", "changes", "digits", "upper", "distinct", "words", "path", "named", "assigned", "quoted")


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id, start (in code points), value, before and after of every candidate.

    NULL and empty texts have none; repeated rows each give theirs. Only doc_id and
    text are read.
    """
    gap = F.split("text", CANDIDATE, -1)  # one piece more than there are candidates
    found = docs.select("doc_id", "text").where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), gap.alias("gaps"),
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"))
    # A long name may be a candidate itself, and still stands before its value
    led = F.zip_with(F.concat(F.array(F.lit("")), "values"), "gaps", lambda v, g: F.struct(
        F.length(g).alias("gap"), F.right(F.concat(v, g), F.lit(CONTEXT)).alias("before")))
    pieces = F.zip_with(
        F.zip_with("values", F.slice(led, F.lit(1), F.size("values")),
                   lambda v, g: F.struct(v.alias("value"), g["gap"].alias("gap"), g["before"].alias("before"))),
        F.slice("gaps", F.lit(2), F.size("values")),
        lambda p, g: F.struct(p["value"].alias("value"), p["gap"].alias("gap"), p["before"].alias("before"),
                              F.left(g, F.lit(CONTEXT)).alias("after")))
    each = found.select("doc_id", "row", F.posexplode(pieces).alias("at", "c")).select("doc_id", "row", "at", "c.*")
    earlier = Window.partitionBy("row").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.col("gap") + F.length("value")).over(earlier) - F.length("value")
    return each.select("doc_id", start.cast("long").alias("start"), "value", "before", "after")


def _share(value: Column, removed: str) -> Column:
    return 1 - F.length(F.regexp_replace(value, removed, "")) / F.length(value)


def frequent_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The ``size`` most frequent words of three letters or more, lower-cased. Ties go by the word."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![\p{L}\d])\p{L}{3,}+(?!\d)"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size)
    return [r.word for r in top.collect()]


def with_features(found: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """The candidates with a column f_... for each of FEATURES."""
    # Names are often joined words: accessKey, access_key
    parts = F.transform(F.regexp_extract_all("value", F.lit(r"\p{Lu}?\p{Ll}+|\p{Lu}+"), F.lit(0)), F.lower)
    split = found.withColumn("_parts", F.filter(parts, lambda p: F.length(p) > 2))
    found = StopWordsRemover(stopWords=list(dictionary) or [""], inputCol="_parts", outputCol="_unknown").transform(split)
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    runs = value
    for kind, letter in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        runs = F.regexp_replace(runs, kind, letter)
    number = {
        "length": F.length(value),
        "changes": F.length(runs) / F.length(value),
        "digits": _share(value, "[0-9]"),
        "upper": _share(value, "[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "words": (F.length(F.array_join("_parts", "")) - F.length(F.array_join("_unknown", ""))) / F.length(value),
        "path": before.rlike(r"[./\\:]$") | after.rlike(r"^[./\\][a-z]") | value.rlike("/[a-z]+/"),
        "named": before.rlike(r"(?i)" + _NAME + r"[\w\-]{0,20}\W{0,4}$"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$"),
        "quoted": before.rlike("[\"'`]$") & after.rlike("^[\"'`]"),
    }
    return found.withColumns({f"f_{name}": column.cast("double") for name, column in number.items()}).drop("_parts", "_unknown")


def label_known(found: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """The candidates with ``label``, for tables without reviewed findings: 1 for a secret,
    0 for none, NULL where neither is sure.

    Sure secrets are KNOWN_KEYS, and hexadecimal values assigned to a credential word. Sure
    others stand after no credential word and don't mix letters and digits as keys do, or are checksums;
    a value of dictionary words alone is none either. The rest, such as short passwords and
    keys of unknown form, is not held against them.
    """
    value, named = F.col("value"), F.col("f_named") == 1
    digest = value.rlike(r"^[0-9a-f]+$") & value.rlike("[0-9]")
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~digest
    label = (F.when(value.rlike(KNOWN_KEYS) | named & (F.col("f_assigned") == 1) & digest & (F.length(value) >= 12), 1)
             .when(~named & ~mixed | (F.col("f_words") > 0.9), 0))
    return with_features(found, dictionary).withColumn("label", label).select(*found.columns, "label")


def fit_forest(labelled: DataFrame, dictionary: Sequence[str], sample_per_class: int = 5000, trees: int = 20) -> PipelineModel | None:
    """A forest trained on findings with a 0/1 ``label`` (others are left out): at most
    ``sample_per_class`` of either class, chosen by a hash of the finding. None when a
    class has no finding, since there is nothing to tell apart.

    Most labelled secrets are long keys, while passwords are short. So each secret is also
    learned with its value cut to 6 to 15 characters."""
    order = F.xxhash64("value", "before")
    parts = [labelled.where(F.col("label") == k).orderBy(order, "value", "before").limit(sample_per_class) for k in (0, 1)]
    if any(part.isEmpty() for part in parts):
        return None
    inputs = VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features")
    cut = F.substring("value", F.lit(1), F.pmod(order, F.lit(10)).cast("int") + 6)
    findings = parts[0].unionByName(parts[1]).unionByName(parts[1].withColumn("value", cut))
    rows = with_features(findings, dictionary).withColumn("label", F.col("label").cast("double"))
    # Each tree sees a few features only, so no single one decides alone
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, featureSubsetStrategy="3", seed=1)
    return PipelineModel([inputs, forest.fit(inputs.transform(rows))])


def secrets(found: DataFrame, forest: PipelineModel | None, dictionary: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """The candidates that the forest takes for secrets: doc_id, start, end, value and
    probability. Without a forest there are none."""
    if forest is None:
        scored = found.limit(0).withColumn("probability", F.lit(0.0))
    else:
        scored = forest.transform(with_features(found, dictionary)).withColumn("probability", vector_to_array("probability")[1])
    return scored.where(F.col("probability") >= threshold).select(
        "doc_id", "start", (F.col("start") + F.length("value")).alias("end"), "value", "probability")
