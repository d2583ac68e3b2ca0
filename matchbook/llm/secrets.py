"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

A candidate is a value assigned to the name of a secret, a key with its issuer's prefix,
or a long run of key characters with a digit in it.  Most are harmless: card numbers,
digests, identifiers, file names.  The forest judges a candidate by its length, its
changes between kinds of characters, the share of it that is made of common words,
whether it is part of a path, and the words beside it.

Everything is a DataFrame expression or a built-in learner of Spark.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words that names, paths and identifiers are made of.
COMMON_WORDS = """access admin archive article asset author backup blog book build cache card chapter
client code commit common config content count daily data date default detail document download draft
email event example feature file final first folder format forum group header home image import index
item language last level library license list local login main manual master media member message model
month name network news note number object office order page paper part photo picture post press print
product profile program project public record release report resource result review sample school
script search section server service session source start static status story study summary support
system table team template test text theme thread time title topic track update upload user value
version video view week white work world year""".split()
NAMES = r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|key|auth|bearer|credentials?)"
#: What stands between a name and its value, as in ``name = "value``, ``'name' => 'value`` or ``name: value``.
ASSIGNS = r"""["'`\]]{0,2}\s{0,3}(?:=>|:=|={1,3}|:)\s{0,3}["'`]?"""
SECRET_NAMES = rf"{NAMES}(?:\W{{0,4}}|{ASSIGNS})$"
#: What stands for a value or follows a name in prose.
PLACEHOLDERS = (r"^(?i:none|null|nil|true|false|yes|no|undefined|string|str|text|int|required|optional|the|an?|is|it"
                r"|to|of|in|for|your\W.*|[*x]+|\$?\{.*|%s|\[.*)$")
HARMLESS_NAMES = (r"(?i)(sha\d*|md5|digest|checksum|commit|revision|uuid|guid|isbn|order|invoice|card"
                  r"|phone|version|id|file|image|page)\W{0,4}$")
#: Prefixes by which issuers mark their keys.
ISSUERS = "(?:AKIA|ASIA|AIza|ghp_|gho_|ghs_|glpat-|xox[abp]-|sk_live_|sk-|SG_)"
ISSUED = rf"^{ISSUERS}[A-Za-z0-9+/_-]{{12}}"
LONG_RUN = r"(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"
#: A value ends at a space, a quote, closing punctuation or the next assignment; addresses are no values.
#: In quotes it may have spaces, unless a long run is among its words.
VALUE = (r"""(?![A-Za-z]{1,9}://)(?:(?<=")(?![^"\r\n]*[A-Za-z0-9+/_-]{16})[^"\r\n]++(?=")"""
         r"""|(?<=')(?![^'\r\n]*[A-Za-z0-9+/_-]{16})[^'\r\n]++(?=')"""
         r"""|(?![=:])(?:[^\s"'`<>&.,;:)\]}]++"""
         r"""|(?:(?![&,;]\w[\w.-]*+[=:])[&.,;:)\]}])++(?=[^\s"'`<>&.,;:)\]}]))++)""")
#: The first two look-behinds are quick and turn most places down.
CANDIDATE = (rf"""(?<=[=:\s"'`])(?<=[=:]>?\s{{0,3}}["'`]?)(?<={NAMES}{ASSIGNS}){VALUE}"""
             rf"|(?<![A-Za-z0-9+/_-])(?:{ISSUERS}[A-Za-z0-9+/_-]++={{0,2}}|{LONG_RUN})")
UUID = r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$"
FEATURES = ["length", "changes", "digits", "capitals", "distinct", "hexadecimal", "common_words", "in_path",
            "secret_name", "harmless_name", "placeholder", "issued"]
#: Characters beside a candidate that count as its neighbourhood.
NEAR_CHARS = 40


def _share(text: str, pattern: str) -> Column:
    """The share of the text's characters that the pattern covers."""
    size = F.char_length(text)
    return (size - F.char_length(F.regexp_replace(text, pattern, ""))) / F.greatest(size, F.lit(1))


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per candidate: ``id``, ``start`` and ``end`` in code points, ``found`` and features.

    Null and empty texts have none.  Other columns of ``docs`` are ignored.
    """
    pattern = F.lit(CANDIDATE)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .where(F.col("text").rlike(CANDIDATE)).withColumn("row", F.monotonically_increasing_id())
    parts = rows.select(
        "id", "row", F.regexp_extract_all("text", pattern, F.lit(0)).alias("all"),
        F.split("text", CANDIDATE, -1).alias("between"))
    each = parts.select("id", "row", "between", F.posexplode("all").alias("at", "found")).select(
        "id", "row", "at", "found", F.char_length(F.get("between", F.col("at"))).alias("gap"),
        F.right(F.get("between", F.col("at")), F.lit(NEAR_CHARS)).alias("before"),
        F.left(F.get("between", F.col("at") + 1), F.lit(NEAR_CHARS)).alias("after"))
    size = F.char_length("found")
    end = F.sum(F.col("gap") + size).over(Window.partitionBy("row").orderBy("at"))
    kinds = F.translate("found", "bcdefghijklmnopqrstuvwxyzBCDEFGHIJKLMNOPQRSTUVWXYZ123456789+/_-=",
                        "a" * 25 + "A" * 25 + "0" * 9 + "-" * 5)
    changes = F.char_length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1
    path = F.col("before").rlike(r"([/\\.]|\w://\S*|[?&]\w+=)$") | F.col("after").rlike(r"^[/\\.]\w")
    return each.withColumn("end", end.cast("long")).select(
        "id", (F.col("end") - size).alias("start"), "end", "found", "before",
        size.cast("double").alias("length"), (changes / size).alias("changes"),
        _share("found", "[0-9]").alias("digits"), _share("found", "[A-Z]").alias("capitals"),
        (F.size(F.array_distinct(F.split("found", ""))) / size).alias("distinct"),
        F.col("found").rlike("^[0-9a-f]+$").cast("double").alias("hexadecimal"),
        _share("found", "(?i)" + "|".join(COMMON_WORDS)).alias("common_words"),
        path.cast("double").alias("in_path"),
        F.col("before").rlike(SECRET_NAMES).cast("double").alias("secret_name"),
        F.col("before").rlike(HARMLESS_NAMES).cast("double").alias("harmless_name"),
        F.col("found").rlike(PLACEHOLDERS).cast("double").alias("placeholder"),
        F.col("found").rlike(ISSUED).cast("double").alias("issued"))


def label_by_rule(candidates: DataFrame) -> DataFrame:
    """Label the candidates whose nature is certain: 1 for secrets, 0 for others, else null.

    Issuers' prefixes are certain, and so are letters with digits assigned to the name of a
    secret.  Plain numbers are harmless unless they are so assigned; universally unique
    identifiers, placeholders and candidates made of common words always are.  Use it where
    no reviewed findings exist.
    """
    found, named = F.col("found"), F.col("secret_name") == 1
    harmless = (found.rlike("^[0-9=-]+$") & ~named) | found.rlike(UUID) | (F.col("placeholder") == 1) \
        | (F.col("common_words") > 0.5)
    secret = (F.col("issued") == 1) | (named & found.rlike("^(?=.*[A-Za-z])(?=.*[0-9]).{6}"))
    return candidates.withColumn("label", F.when(harmless, 0.0).when(secret, 1.0))


def example_findings(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Labelled findings in made-up texts, for kinds of secrets that a table has few of or none.

    Half are invented secrets: passwords of any length and signs, and issued keys.  The others
    are placeholders, numbers, identifiers, digests and paths.
    """
    draw = lambda salt, size: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(size)).cast("int")
    pick = lambda salt, *some: F.get(F.array(*[F.lit(x) for x in some]), draw(salt, len(some)))
    cut = lambda text, low, high: F.left(text, draw(f"{low} {high}", high - low + 1) + low)
    digest = F.sha2(F.col("id").cast("string"), 256)
    letters = F.translate(digest, "0123456789abcdef", "etaoinshrdlcumgp")
    digits = F.translate(digest, "abcdef", "271828")
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9]", "")
    mixed = F.when(draw("plain", 3) == 0, F.translate(mixed, "0123456789", "qwzxkvjbyf")).otherwise(mixed)
    word = lambda salt: pick(salt, *COMMON_WORDS)

    name = pick("name", "password=", "pwd: ", '"password": "', "secret = '", "token=", 'api_key = "',
                "'passphrase' => '")
    assigned = lambda value: F.concat(name, value, F.regexp_extract(name, "[\"']$", 0))
    secret = pick(
        "secret", assigned(cut(letters, 5, 14)), assigned(F.concat(cut(letters, 3, 9), cut(digits, 1, 4))),
        assigned(F.concat(cut(letters, 2, 6), pick("sign", *"!@#$%*?"), cut(mixed, 2, 9), pick("end", "", *"!?#"))),
        assigned(cut(digits, 4, 12)), assigned(cut(mixed, 6, 40)), assigned(cut(digest, 12, 64)),
        assigned(F.concat_ws(" ", *[F.substring(letters, at, n) for at, n in ((1, 5), (6, 4), (10, 7))])),
        F.concat(pick("issuer", "AKIA", "ASIA"), F.upper(F.left(mixed, F.lit(16)))),
        F.concat(pick("issuer", "ghp_", "gho_", "glpat-", "xoxb-", "sk_live_", "sk-", "AIza"), cut(mixed, 16, 36)))
    harmless = pick(
        "harmless", assigned(pick("value", "None", "null", "true", "string", "required", "optional", "${NAME}", "***")),
        F.concat(pick("prose", "The key: ", "a secret: "), pick("value", "it", "the", "is", "to", "in")),
        F.concat(pick("number", "", "card ", "order "), cut(digits, 16, 20)),
        F.concat_ws("-", *[F.substring(digest, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]),
        F.concat(pick("digest", "commit ", "sha256: ", "md5 "), cut(digest, 32, 64)),
        F.concat(F.lit("/"), word("a"), F.lit("/"),
                 F.concat_ws("-", word("b"), word("c"), word("d"), F.left(digits, F.lit(4)))),
        F.concat(F.lit("sk-"), cut(letters, 2, 6)))
    texts = spark.range(count).withColumn("text", F.concat(
        F.lit("some words "), F.when(F.col("id") % 2 == 1, secret).otherwise(harmless), F.lit(" and more")))
    return find_candidates(texts, "id").withColumn("label", (F.col("id") % 2).cast("double"))


def _drawn(rows: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` weighted rows that stand for all of them.

    A row's rank is its weight over a random number from its hash.  Those of the highest rank
    are kept and weigh at least as much as the first rank left out, so heavy rows always stay
    and the expected total weight is that of all rows.
    """
    chance = (F.pmod(F.xxhash64(*FEATURES), F.lit(1 << 40)) + 1) / (1 << 40)
    ranked = rows.withColumn("rank", F.col("weight") / chance).orderBy(F.desc("rank")).limit(most + 1)
    count, least = ranked.agg(F.count("*"), F.min("rank")).first()
    if count > most:
        ranked = ranked.where(F.col("rank") > least).withColumn("weight", F.greatest("weight", F.lit(least)))
    return ranked.drop("rank")


def train_forest(findings: DataFrame, most: int = 20_000, trees: int = 20, depth: int = 6,
                 seed: int = 1, examples: DataFrame | None = None) -> PipelineModel | None:
    """A forest from labelled findings (``label`` 0 or 1), at most ``most`` different ones.

    Equal findings count as one with their number as its weight.  Each label gets up to half
    of ``most``, so neither can crowd out the other.  ``examples`` are further labelled findings, which
    together weigh as much as the others.  Returns None unless both labels occur.
    """
    different = findings.where("label is not null").groupBy("label", *FEATURES) \
        .agg(F.count("*").cast("double").alias("weight"))
    labelled = _drawn(different.where("label = 0"), most // 2) \
        .unionByName(_drawn(different.where("label = 1"), most // 2))
    if examples is not None:
        weight = (labelled.agg(F.sum("weight")).first()[0] or 1.0) / max(examples.count(), 1)
        labelled = labelled.unionByName(examples.select("label", *FEATURES, F.lit(weight).alias("weight")))
    if labelled.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth,
                                    seed=seed)
    return PipelineModel([assembler, forest.fit(assembler.transform(labelled))])


def find_secrets(docs: DataFrame, forest: PipelineModel | None, id_col: str = "doc_id",
                 text_col: str = "text", least_score: float = 0.5) -> DataFrame:
    """``(id, start, end, score)``: the candidates that the forest takes for secrets.

    Without a forest every candidate is returned with a null score.  Repeated rows repeat
    their findings; rows without an id keep theirs.
    """
    found = find_candidates(docs, id_col, text_col)
    if forest is None:
        judged = found.withColumn("score", F.lit(None).cast("double"))
    else:
        judged = forest.transform(found) \
            .withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= least_score)
    return judged.select(F.col("id").alias(id_col), "start", "end", "score")
