"""Finding credentials in texts, and telling live ones from copied examples.

Patterns name the candidates: assignments to password-like names, cloud access
keys and long hexadecimal strings. The corpus then tells how widely each is
held. Candidate values are hashed and counted by distinct repositories and
distinct owners: a value that several owners or many repositories hold is a
copied example, one that a single owner holds in a few looks live. Long mixed
tokens that no pattern names are reported as well, but only if they look live.

Everything is built from Spark's own functions. Texts are scanned once and not
shuffled; only candidates are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from quotapace.session import stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern and group with the value. The last kind must look live to be reported.
KINDS = [
    ("assign", ASSIGN, 2),
    ("access", r"AKIA[A-Z0-9]{14,}+", 0),
    ("hex", r"[0-9a-f]{16,}+", 0),
    ("owned", r"(?<![\w-])(?=[a-z0-9_-]*+[A-Z])(?=[A-Z0-9_-]*+[a-z])(?=[A-Za-z_-]*+[0-9])[\w-]{24,}+", 0),
]
LEAST_VALUE = 12
#: A value in more repositories than this is a copied example, even if all have one owner.
FEW_REPOSITORIES = 20
RUN = 256
SPAN = "struct<start:int,stop:int,kind:int,value:bigint>"


def spans(found: str, values: str, gaps: str, kind: int, least: int) -> Column:
    """Start, stop, kind and value hash of each match, in code points.

    ``gaps`` holds the text between the matches, which fills the distances from
    one match to the next. The matches are taken ``RUN`` at a time, since each
    step copies the list it adds to; the runs are joined once at the end.
    """
    return F.expr(f"""
        CASE WHEN size({found}) > 0 THEN flatten(transform(aggregate(
            sequence(0, (size({found}) - 1) div {RUN}),
            array(named_struct('at', 0, 'spans', CAST(array() AS array<{SPAN}>))),
            (runs, n) -> concat(runs, array(aggregate(
                slice(arrays_zip({', '.join(dict.fromkeys((found, values, gaps)))}), CAST(n * {RUN} + 1 AS INT), {RUN}),
                named_struct('at', element_at(runs, -1).at, 'spans', CAST(array() AS array<{SPAN}>)),
                (acc, m) -> named_struct(
                    'at', acc.at + length(m.{gaps}) + length(m.{found}),
                    'spans', CASE WHEN length(m.{values}) >= {least} THEN concat(acc.spans, array(named_struct(
                        'start', acc.at + length(m.{gaps}), 'stop', acc.at + length(m.{gaps}) + length(m.{found}),
                        'kind', {kind}, 'value', xxhash64(m.{values})))) ELSE acc.spans END))))), run -> run.spans))
        ELSE CAST(array() AS array<{SPAN}>) END""")


def looks_live(secret: str = "") -> str:
    """The SQL condition that a secret belongs to one owner and isn't copied around."""
    return f"{secret}owners <= 1 AND {secret}repositories <= {FEW_REPOSITORIES}"


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """(doc_id, secrets) of every row of ``docs`` (doc_id, text, and the two named columns).

    ``secrets`` lists kind, start, stop (excluded), repositories and owners,
    by start and then in the order of ``KINDS``. Positions count code points.
    An assignment spans name and value, and its value has at least 12
    characters. Null texts have none. A null repository or owner counts as
    none, so a value without any known owner isn't widely held. Rows that
    repeat a doc_id count as copies.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select("doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), text.alias("text"))
    for kind, (_, pattern, group) in enumerate(KINDS):
        scanned = scanned.withColumn(f"found{kind}", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    for kind, (_, pattern, group) in enumerate(KINDS):
        # Splitting by the same pattern gives the text around the matches, with one piece after the last.
        some, pieces = F.size(f"found{kind}") > 0, F.split("text", pattern, -1)
        scanned = scanned.withColumn(f"gaps{kind}", F.when(some, F.slice(pieces, 1, F.size(f"found{kind}"))))
        if group:
            secret = F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
            scanned = scanned.withColumn(f"value{kind}", F.when(some, secret))
    found = F.concat(*[spans(f"found{kind}", f"value{kind}" if group else f"found{kind}", f"gaps{kind}", kind,
                             LEAST_VALUE if group else 0) for kind, (_, _, group) in enumerate(KINDS)])
    candidates = stored(scanned.select("doc_id", "repository", "owner", F.array_sort(found).alias("found")))

    single = candidates.where(F.size("found") > 0).select("doc_id", "repository", "owner", F.inline("found"))
    holders = stored(single.groupBy(F.col("value").alias("held")).agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")))
    reported = (single.join(holders, F.col("value") == F.col("held"))
                .where((F.col("kind") < len(KINDS) - 1) | F.expr(looks_live())))
    names = F.element_at(F.array(*[F.lit(name) for name, *_ in KINDS]), F.col("kind") + 1)
    by_doc = (reported.groupBy(F.col("doc_id").alias("secret_doc"))
              .agg(F.array_sort(F.collect_set(F.struct("start", F.col("kind").alias("place"), "stop", names.alias("kind"),
                                                       "repositories", "owners"))).alias("secrets")))
    return (candidates.select("doc_id").join(by_doc, F.col("doc_id").eqNullSafe(F.col("secret_doc")), "left")
            .select("doc_id", F.coalesce("secrets", F.array().cast(by_doc.schema["secrets"].dataType)).alias("secrets")))
