"""Secret scans with multipart credential linking.

Some patterns are telling alone: assigned passwords and tokens, cloud access ids, long hex
strings. Others, such as a login name, an address or a bare 40-character key, are weak:
they are reported only where complementary parts of a credential stand close by. Parts of
a text are joined by interval: a part's scope reaches ``SCOPE`` characters before its start
and after its end, however long the part is.

Texts are searched row by row; only the few short rows that describe matches are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagfleet.session import materialize, small_side

SCOPE = 300
MARK = "[secret]"
# Texts with secrets up to this number are sent to all tasks for redaction; beyond it they are shuffled.
REDACT_BROADCAST_ROWS = 100_000


@dataclass(frozen=True)
class Part:
    """One kind of credential part. ``hint`` is a plain string that every match contains;
    matches whose ``group`` is shorter than ``least`` are dropped after matching."""

    kind: str
    role: str
    pattern: str
    least: int = 1
    group: int = 0
    weak: bool = False
    hint: str = ""


PARTS = [
    Part("assign", "secret", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Part("access", "identifier", r"AKIA[A-Z0-9]+", 16, hint="AKIA"),
    Part("hex", "secret", r"[0-9a-f]{32,}"),
    Part("login", "identifier", r"""(?i:username|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]+""", weak=True),
    Part("key", "secret", r"(?<![A-Za-z0-9+/=])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", weak=True),
    Part("endpoint", "endpoint", r"""https?://[^\x20\x09-\x0D"'<>]+""", weak=True, hint="://"),
]
ROLES = ("identifier", "secret", "endpoint")


def _matches(text: Column, at: int, part: Part) -> Column:
    """Every match as (kind, place, gap, length, long_enough); ``gap`` is the number of
    characters between it and the match before."""
    found = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(part.group)) if part.group else found
    rows = F.transform(
        F.arrays_zip(F.split(text, part.pattern, -1).alias("gap"), found.alias("match"), tested.alias("tested")),
        lambda m, i: F.struct(
            F.lit(at).alias("kind"), i.alias("place"), F.length(m["gap"]).cast("long").alias("gap"),
            F.length(m["match"]).cast("long").alias("length"), (F.length(m["tested"]) >= part.least).alias("long_enough"),
        ),
    )
    present = text.contains(part.hint) if part.hint else text.rlike(part.pattern)
    return F.when(present, F.filter(rows, lambda m: m["length"].isNotNull()))


def find_secrets(docs: DataFrame, keep: list[str], text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep`` and ``spans``, sorted by start and kind.

    A span has kind, start and end in characters, end exclusive, and weak. A null or empty
    text has no spans. Weak identifiers need a secret with at most ``scope`` characters in
    between, weak secrets an identifier, and endpoints both.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<kind:int,place:int,gap:bigint,length:bigint,long_enough:boolean>>")
    found = F.flatten(F.array(*[F.coalesce(_matches(text, i, p), none) for i, p in enumerate(PARTS)]))
    rows = materialize(docs.select(F.struct(*keep).alias("_kept"), F.monotonically_increasing_id().alias("_row"), found.alias("_found")))
    span = F.struct("start", F.col("kind").alias("order"), "kind", "end", "weak")
    types = "array<struct<start:bigint,order:int,kind:int,end:bigint,weak:boolean>>"

    upto = Window.partitionBy("_row", "kind").orderBy("place")
    before = Window.partitionBy("_row").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("_row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # A part of a role is near if the last end before, or the first start after, is in scope.
    near = lambda role: F.coalesce(F.col("start") - F.max(F.when(F.col("role") == role, F.col("end"))).over(before) <= scope, F.lit(False)) | F.coalesce(
        F.min(F.when(F.col("role") == role, F.col("start"))).over(after) - F.col("end") <= scope, F.lit(False)
    )
    numbered = lambda name, values: F.element_at(F.array(*[F.lit(v) for v in values]), F.col(name) + 1)
    parts = (
        rows.filter(F.size("_found") > 0).select("_kept", "_row", F.inline("_found"))
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(upto))
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("long_enough")
        .withColumn("role", numbered("kind", [p.role for p in PARTS]))
        .withColumn("weak", numbered("kind", [p.weak for p in PARTS]))
        .withColumns({f"has_{r}": near(r) for r in ROLES if r != "endpoint"})
    )
    linked = (
        F.when(F.col("role") == "identifier", F.col("has_secret"))
        .when(F.col("role") == "secret", F.col("has_identifier"))
        .otherwise(F.col("has_identifier") & F.col("has_secret"))
    )
    grouped = parts.groupBy("_row").agg(
        F.first("_kept").alias("_kept"), F.sort_array(F.collect_list(F.when(~F.col("weak") | linked, span))).alias("spans")
    )
    # Rows whose matches were all too short have no parts left.
    alone = rows.filter(F.size("_found") == 0).select("_kept", F.array().cast(types).alias("spans"))
    short = rows.filter((F.size("_found") > 0) & ~F.exists("_found", lambda m: m["long_enough"])).select("_kept", F.array().cast(types).alias("spans"))
    names = F.transform("spans", lambda s: F.struct(
        F.element_at(F.array(*[F.lit(p.kind) for p in PARTS]), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["weak"].alias("weak")
    ))
    return grouped.select("_kept", "spans").union(alone).union(short).select("_kept.*", names.alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """``docs`` with every reported span replaced by ``[secret]``; all rows and columns stay.

    Spans that overlap become one mark. An ``n_chars`` column follows the new text's length.
    """
    keyed = docs.select(F.col(text_col).alias("_text"), F.xxhash64(text_col).alias("_hash"), F.length(text_col).alias("_length"))
    found = find_secrets(keyed, ["_hash", "_length"], "_text", scope).filter(F.size("spans") > 0).dropDuplicates(["_hash", "_length"])
    merged = (
        found.select("_hash", "_length", F.inline("spans"))
        .withColumn("_reach", F.coalesce(F.max("end").over(Window.partitionBy("_hash", "_length").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .groupBy("_hash", "_length")
        .agg(
            F.sort_array(F.collect_list(F.when((F.col("start") > F.col("_reach")) | (F.col("start") == 0), F.struct(F.col("_reach").alias("at"), F.col("start").alias("to"))))).alias("_gaps"),
            F.max("end").alias("_last"),
        )
    )
    secrets = small_side(merged, REDACT_BROADCAST_ROWS)
    text, gaps = docs[text_col], secrets["_gaps"]
    pieces = F.transform(
        F.concat(gaps, F.array(F.struct(secrets["_last"].alias("at"), F.length(text).cast("long").alias("to")))),
        lambda g: F.substring(text, (g["at"] + 1).cast("int"), (g["to"] - g["at"]).cast("int")),
    )
    clean = F.when(gaps.isNull(), text).otherwise(F.array_join(pieces, MARK))
    same = (F.xxhash64(text) == secrets["_hash"]) & (F.length(text) == secrets["_length"])
    # The columns are numbered on the way, so their names can be any.
    given = [docs[f"`{f.name}`"].alias(f"given{i}") for i, f in enumerate(docs.schema.fields)]
    joined = docs.join(secrets, same, "left").select(*given, gaps.isNotNull().alias("changed"), clean.alias("clean"))

    def value(i: int, name: str) -> Column:
        if name == text_col:
            return F.col("clean")
        return F.when(F.col("changed"), F.length("clean")).otherwise(F.col(f"given{i}")) if name == "n_chars" else F.col(f"given{i}")

    return joined.select(*[value(i, f.name).cast(f.dataType).alias(f.name) for i, f in enumerate(docs.schema.fields)])
