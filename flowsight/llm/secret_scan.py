"""Find secrets in text with patterns and a random forest that removes false positives.

Everything runs as DataFrame expressions and MLlib; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.frames import stored, table

#: 16 or more characters that keys and tokens are made of: a candidate wherever they stand.
CANDIDATE = "[A-Za-z0-9+/_=-]{16,}"
#: Words that name a secret beside it.
SECRET_NAMES = "(?i)(token|secret|passw|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credential|auth(?!or(?!i))|bearer)"
#: Where a word begins; white space stays with the word before it.
_WORD_START = r"(?<=[\x20\x09-\x0D])(?![\x20\x09-\x0D])"
_NAME = SECRET_NAMES + r"""[a-z0-9+/_.-]*+["'\])]*+"""
_SIGN = r"\s*+[=:]++>?+"
_SCHEME = r"(?:(?:bearer|basic)\s++)?+"
#: The name of a secret and what assigns a value to it.  Only a quoted value may stand on the next line.
_ASSIGNED = _NAME + _SIGN + r"""(?:[ \t]*+|\s*+(?=["']))""" + _SCHEME
_QUOTE = r"""(?<quote>"{3}|'{3}|["'])"""
#: What is in quotes, or all up to white space; empty quotes are no value.
_VALUE = rf"""(?!""(?!")|''(?!'))(?:{_QUOTE}.+?(?<!\\)\k<quote>|\S+(?<![,;]))"""
#: An assigned value or another candidate, in group 3.  ``\k<named>`` is empty and matches only after an assignment.
_FOUND = rf"(?:(?>[A-Za-z0-9+/_=-]*?{_ASSIGNED})(?<named>)|)(\k<named>{_VALUE}|{CANDIDATE})"
#: A quoted value that its word doesn't close.
_OPEN = rf"{_ASSIGNED}{_QUOTE}(?!.*\k<quote>).*\z"
#: A quoted value from its first quote to the one that closes it.
_CLOSED = r"""^("{3}|'{3}|["']).*?(?<!\\)\1"""
FEATURES = ["length", "digits", "capitals", "changes", "variety", "known_words", "in_path", "named", "assigned", "quoted"]


def common_words(docs: DataFrame, most: int = 300) -> list[str]:
    """The ``most`` words of 4 to 12 letters that are in most documents."""
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("\\b[a-z]{4,12}\\b"), F.lit(0)))).alias("word"))
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect()]


def find_candidates(docs: DataFrame, dictionary: list[str]) -> DataFrame:
    """One row for each candidate in the whole texts of ``docs`` (doc_id, text), with its place and features.

    doc_id, word_at (number of the word it begins in, from 0), nth (from 0 in that
    word), value and ``FEATURES``.  Candidates are all values assigned to the name
    of a secret, whatever their length and characters, and all other runs of
    ``CANDIDATE``.  A quoted value may hold spaces but no line break.
    Features: length; shares of digits and capitals; changes between kinds of
    characters, and distinct characters, for each character; share of letters in
    ``dictionary`` words; whether its word looks like a path or address; whether
    one of the two words before names a secret; whether it is assigned (= or :);
    whether it is quoted.  Null and empty texts have no candidates.
    """
    # Words leave through a generator, so that the expressions below read them and don't split the text again.
    texts = docs.select("doc_id", F.explode(F.array(F.struct(
        F.split("text", _WORD_START).alias("words"), F.col("text").rlike(_NAME + _SIGN).alias("assigns")))).alias("text"))
    words = F.col("text.words")

    def holder(word: Column, at: Column) -> Column:
        """The word with what its candidates are read from, or null if it has none."""
        before = F.concat(F.coalesce(F.get(words, at - 2), F.lit("")), F.coalesce(F.get(words, at - 1), F.lit("")))
        begun = F.concat(F.regexp_extract(before, rf"{_NAME}(?:{_SIGN}\s*+{_SCHEME})?+\s*$", 0), word)
        part = F.when(F.col("text.assigns") & begun.rlike(f"^{_ASSIGNED}{_VALUE}"), begun).otherwise(word)
        # A value ends on its line, so the next words are mostly enough; only longer ones read on.
        ahead = lambda most: F.array_join(F.slice(words, at + 2, most), "")
        ends = lambda text: F.concat(F.regexp_extract(part, _OPEN, 2), text).rlike(_CLOSED + r"|\n")
        rest = F.when(F.col("text.assigns") & part.rlike(_OPEN),
                      F.when(ends(ahead(F.lit(32))), ahead(F.lit(32))).when(ends(ahead(F.lit(4096))), ahead(F.lit(4096)))
                      .otherwise(ahead(F.size(words))))
        return F.when(((F.length(word) >= 16) & word.rlike(CANDIDATE)) | (F.col("text.assigns") & part.rlike(_ASSIGNED + _VALUE)),
                      F.struct(at.alias("word_at"), F.regexp_replace(word, r"\s+$", "").alias("word"), before.alias("before"),
                               part.alias("part"), F.coalesce(rest, F.lit("")).alias("rest")))

    held = (texts.select("doc_id", F.explode(F.filter(F.transform(words, holder), lambda x: x.isNotNull())).alias("x"))
            .select("doc_id", "x.*"))
    quote = F.regexp_extract("part", _OPEN, 2)
    closed = F.regexp_extract(F.concat(quote, "rest"), _CLOSED, 0)
    whole = F.when(F.col("rest") == "", F.col("part")).otherwise(F.concat("part", F.substr(closed, F.length(quote) + 1)))
    held = held.select("doc_id", "word_at", "word", "before", F.explode(F.array(whole)).alias("whole"))
    bare = lambda x: F.regexp_replace(x, r"""^("{3}|'{3}|["'])(.*?)\1?$""", "$2")
    every = lambda group: F.regexp_extract_all("whole", F.lit(_FOUND), F.lit(group))
    pairs = F.zip_with(every(3), every(0), lambda x, y: F.struct(bare(x).alias("value"), (x != y).alias("given")))
    values = (held.select("*", F.posexplode(pairs).alias("nth", "pair"))
              .select("*", "pair.*").filter(F.col("value").rlike(r"\S")))
    value, size = F.col("value"), F.length("value")
    without = lambda pattern: F.length(F.regexp_replace(value, pattern, ""))
    known = size - F.length(F.regexp_replace(F.lower(value), "|".join(sorted(dictionary, key=len, reverse=True)) or "$^", ""))
    flag = lambda test: test.cast("double")
    head = F.concat("before", F.call_function("substring_index", F.col("word"), value, F.lit(1)))
    features: dict[str, Column] = {
        "length": size.cast("double"), "digits": 1 - without("[0-9]") / size, "capitals": 1 - without("[A-Z]") / size,
        "changes": F.length(F.regexp_replace(value, "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+", "x")) / size,
        "variety": F.size(F.array_distinct(F.split(value, ""))) / size, "known_words": known / size,
        "in_path": flag(F.col("word").rlike("://|\\.[a-z]{2,5}$|^[./~]|/.*/|@")),
        "named": flag(F.col("given") | head.rlike(SECRET_NAMES)),
        "assigned": flag(F.col("given") | head.rlike("[=:]\\s*[\"']?$")),
        "quoted": flag(F.col("word").rlike("^[^\"']*[\"']")),
    }
    return values.select("doc_id", "word_at", "nth", "value", *[c.alias(name) for name, c in features.items()])


def presumed_secrets(candidates: DataFrame, most: int = 20_000, seed: int = 13) -> DataFrame:
    """Label up to ``most`` candidates, chosen by a hash, where no reviewed findings exist.

    What is assigned to the name of a secret counts as one.  Half of the labelled
    rows hide those two features, so that the forest also learns the shape of a secret.
    """
    hidden = F.xxhash64(F.lit(seed), "value") % 2 == 0
    sample = candidates.orderBy(F.xxhash64(F.lit(seed), "doc_id", "word_at", "nth")).limit(most)
    return (sample.withColumn("secret", F.col("named") * F.col("assigned"))
            .withColumns({c: F.when(hidden, 0.0).otherwise(F.col(c)) for c in ("named", "assigned")}))


def fit_forest(findings: DataFrame, trees: int = 30, depth: int = 6, seed: int = 1) -> PipelineModel | None:
    """Train on labelled findings: ``FEATURES`` and secret (1 or 0).  None where not both labels are there."""
    findings = findings.filter("secret is not null").repartition(4, "value").sortWithinPartitions("value")
    if findings.select("secret").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth, seed=seed)
    return PipelineModel([assembler, forest.fit(assembler.transform(findings))])


def keep_secrets(candidates: DataFrame, forest: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """Add ``score``, the forest's probability of a secret, and ``secret`` (score of at least ``threshold``).

    Without a forest all candidates count as secrets with a null score.
    """
    if forest is None:
        return candidates.withColumns({"score": F.lit(None).cast("double"), "secret": F.lit(True)})
    scored = forest.transform(candidates).withColumn("score", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "probability", "prediction").withColumn("secret", F.col("score") >= threshold)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate secret in all documents, by place and digest, with the forest's verdict."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    # Training reads the candidates several times.  They are stored with digests, so no secret is written out.
    candidates = stored(find_candidates(docs, common_words(docs)).withColumn("value", F.sha2("value", 256)), "candidates")
    forest = fit_forest(presumed_secrets(candidates))
    return (keep_secrets(candidates, forest)
            .select("doc_id", "word_at", "nth", F.col("value").alias("value_sha256"),
                    F.col("length").cast("int").alias("length"), "score", "secret"))
