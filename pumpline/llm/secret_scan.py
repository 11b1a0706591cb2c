"""Secrets in texts: every key-like run of characters and every value in the place of a password is a
finding, and a random forest removes the false ones by its looks and its surroundings. All steps are
DataFrame functions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import sample_by_class, stored

#: Runs that may be a secret, and the characters of context that are kept on either side.
CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}+={0,2}"
BEFORE, AFTER = 48, 24
#: Names of credentials.
NAMES = r"(?:passw(?:or)?d|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|client[_-]?key|auth|credentials?|bearer)"
#: An assignment to the name of a credential, or the user of an address, just before the finding.
CREDENTIAL = rf"(?i)(?:{NAMES}[\w-]*[\"']?\s*(?:[:=]+>?|\s)\s*[\"']?|://[^\s/:@]*:)$"
#: Values of any length and any characters in these two places, each after the text that leads to it.
PLACED = (
    rf"(?i)({NAMES}[\w-]{{0,40}}[\"']?\s{{0,8}}(?:[:=]+>?|\s)\s{{0,8}}[\"']?)(?!{NAMES}[\w-]{{0,40}}[\"']?[\s:=])"
    r"((?<=\")[^\"\n]+(?=\")|(?<=')[^'\n]+(?=')|[^\s\"'<>]*[^\s\"'<>.,;:)\]}])"
    r"|(://[^\s/:@\"'<>]*:)([^\s/\"'<>]+(?=@))"
)
#: Forms that issuers of keys document: cloud access keys, source hosting, chat, payment and map keys.
ISSUED = r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{40,}|glpat-[\w-]{20}|xox[abprs]-[\w-]{10,}|[sr]k_live_\w{16,}|AIza[\w-]{35})$"
#: Names of public values that look like keys.
PUBLIC = r"(?i)(?:sha-?\d*|md5|crc|checksum|digest|hash|commit|revision|uuid|guid|etag|version|build|isbn|doi|id)[\"']?\s*[:=#]?\s*[\"']?$"
#: Frequent parts of identifiers, paths and placeholders.
DICTIONARY = (
    "account action address admin apache application array backup base bin block build cache change class client code com common component config "
    "content control core count create data date default delete demo dist document download dummy element error event example false field file filter "
    "folder font format function get group handler header home html http image import index info input install int item java key lang layout lib license "
    "light line link list load local log login main manager map media menu message method model module name net new node null number object option org "
    "output package page param parent password path placeholder plugin print private process project public query random read request resource response "
    "result return root sample schema script search section select server service session set setting share size source start state static status string "
    "style system table target task template test text thread time title token type update upload user util value version video view web width window xml your"
).split()


def findings(documents: DataFrame) -> DataFrame:
    """Every candidate with its context: ``doc_id, text_key, finding, before, after``.

    Cutting a text at its candidates gives the parts that stand before and after each. A value in the
    place of a password that is a key-like run as a whole is one finding, not two."""
    parts = F.split("text", CANDIDATE, -1)
    found = F.regexp_extract_all("text", F.lit(f"({CANDIDATE})"), F.lit(1))
    each = F.transform(
        F.col("found"),
        lambda x, i: F.struct(x.alias("finding"), F.right(F.get("parts", i), F.lit(BEFORE)).alias("before"), F.left(F.get("parts", i + 1), F.lit(AFTER)).alias("after")),
    )
    cut = F.split(F.regexp_replace(F.translate("text", "\x01", " "), PLACED, "$1$3\x01$2$4\x01"), "\x01", -1)
    around = F.transform(
        F.col("cut"),
        lambda x, i: F.struct(x.alias("finding"), F.right(F.get("cut", i - 1), F.lit(BEFORE)).alias("before"), F.left(F.get("cut", i + 1), F.lit(AFTER)).alias("after")),
    )
    placed = F.filter(around, lambda x, i: (i % 2 == 1) & ~x["finding"].rlike(f"^{CANDIDATE}$"))
    return (
        documents.where(F.col("text").rlike(CANDIDATE) | F.col("text").rlike(PLACED))
        .select("doc_id", F.xxhash64("text").alias("text_key"), found.alias("found"), parts.alias("parts"), cut.alias("cut"))
        .select("doc_id", "text_key", F.explode(F.concat(each, placed)).alias("x")).select("doc_id", "text_key", "x.*")
    )


def looks(rows: DataFrame) -> DataFrame:
    """Add the features of ``finding, before, after`` that the forest sees."""
    c, n = F.col("finding"), F.length("finding")
    share = lambda pattern: F.regexp_count("finding", F.lit(pattern)) / n
    known = F.length(F.regexp_replace(F.lower(c), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    features = {
        "f_length": n.cast("double"),
        "f_runs": share("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "f_digits": share("[0-9]"),
        "f_upper": share("[A-Z]"),
        "f_vowels": share("(?i)[aeiou]"),
        "f_rare_pairs": share("(?i)[bcdfghjklmnpqrstvwxz]{4}|q[^u]|[0-9][a-z]|[a-z][0-9]"),
        "f_distinct": F.size(F.array_distinct(F.split(c, ""))) / n,
        "f_words": 1 - known / n,
        "f_path": share("[/_-]"),
        "f_credential": F.col("before").rlike(CREDENTIAL).cast("double"),
        "f_public": F.col("before").rlike(PUBLIC).cast("double"),
        "f_assigned": F.col("before").rlike("[:=][\"'\\s]*$").cast("double"),
        "f_quoted": (F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")).cast("double"),
        "f_address": (F.col("before").rlike("[.:/@\\\\]$") | F.col("after").rlike("^[.@:][A-Za-z]")).cast("double"),
    }
    return rows.withColumns(features)


def known_label() -> Column:
    """1 or 0 where a rule is sure about a finding, else null.

    Sure secrets are in an issuer's form, or hold letters and digits and are assigned to a credential;
    short ones need a sign of assignment. Sure non-secrets are plain words, numbers, placeholders and values named as public."""
    c, before = F.col("finding"), F.col("before")
    return (
        F.when(c.rlike(r"(?i)example|sample|placeholder|changeme|dummy|x{6}|(.)\1{7}"), 0)
        .when(c.rlike(ISSUED), 1)
        .when(before.rlike(PUBLIC) | c.rlike(r"^(?:[A-Za-z]?[a-z]+|[A-Z]+|[0-9_\-]+|[\-_=+/]+)$"), 0)
        .when(before.rlike(CREDENTIAL) & c.rlike("[0-9]") & c.rlike("[A-Za-z]") & ~c.rlike(r"\s") & ((F.length(c) >= 16) | before.rlike("[:=]>?[\"'\\s]*$")), 1)
    )


def train_forest(labelled: DataFrame, per_class: int = 10_000) -> PipelineModel | None:
    """A random forest from findings with ``label`` 0 or 1; None unless both labels occur.

    It is fitted on about ``per_class`` findings of each label, drawn by a hash and weighed by the true
    size of their label."""
    seen = stored(looks(sample_by_class(labelled.where("label is not null"), "label", F.concat_ws(" ", "finding", "before"), per_class)), "labelled-findings")
    if seen.select("label").distinct().count() < 2:
        return None
    columns = sorted(c for c in seen.columns if c.startswith("f_"))
    assemble = VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=40, maxDepth=6, seed=13, minInstancesPerNode=2)
    return PipelineModel([assemble, forest.fit(assemble.transform(seen))])


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """The secrets of all whole texts: ``doc_id, text_key, finding, before, probability``.

    ``labelled`` has reviewed findings (``finding, before, after, label``) to train on; without it,
    the findings that ``known_label`` is sure about teach the forest. Where only one label
    occurs, the sure secrets are returned. Null and empty texts have no findings; equal findings of a
    text are returned once for each place."""
    found = stored(findings(documents.select("doc_id", "text")).withColumn("label", known_label()), "findings")
    model = train_forest(found if labelled is None else labelled)
    if model is None:
        return found.where("label = 1").select("doc_id", "text_key", "finding", "before", F.lit(1.0).alias("probability"))
    scored = model.transform(looks(found)).withColumn("probability", vector_to_array("probability")[1])
    return scored.where(F.col("probability") >= least).select("doc_id", "text_key", "finding", "before", "probability")


def redact_secrets(documents: DataFrame, labelled: DataFrame | None = None, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with each secret in ``text`` replaced by ``mark``; rows and columns stay.

    Secrets are replaced wherever they occur in their text, those of under 16 characters as whole words
    only, and longer ones before those that they contain."""
    secrets = stored(scan_secrets(documents, labelled).select("text_key", "finding").distinct(), "secrets")
    listed = secrets.groupBy(F.col("text_key").alias("_key")).agg(F.sort_array(F.collect_set(F.struct(F.length("finding").alias("size"), "finding")), asc=False).alias("_secrets"))
    quoted = mark.replace("\\", r"\\").replace("$", r"\$")

    def replaced(text: Column, secret: Column) -> Column:
        literal = F.concat(F.lit(r"(?<![\p{L}\p{N}_])\Q"), F.replace(secret["finding"], F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}_])"))
        return F.when(secret["size"] < 16, F.regexp_replace(text, literal, F.lit(quoted))).otherwise(F.replace(text, secret["finding"], F.lit(mark)))

    cleaned = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(
        F.aggregate("_secrets", F.col("text"), replaced)
    )
    columns = documents.columns
    marked = documents.select(F.struct("*").alias("_row"), "text", F.xxhash64("text").alias("_text"))
    joined = marked.join(listed, F.col("_text") == F.col("_key"), "left")
    return joined.select(*(cleaned.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in columns))
