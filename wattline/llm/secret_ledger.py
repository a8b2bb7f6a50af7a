"""Secret scans that look at each text once: an incremental ledger of scanned blobs.

Every version of every document is addressed by the SHA-256 of its text. The
ledger records which blob was scanned under which version of which rule, and
what was found. A scan reads only blobs with rule versions the ledger lacks,
however many documents or versions hold the same text; findings are then
joined back to all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Raise ``version`` with every change, so that old blobs are scanned again.

    Matches are leftmost and do not overlap. A match counts if ``group`` of
    ``pattern`` (a Java regular expression) has ``least`` characters or more.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


BASE_RULES = (
    Rule(
        "assign",
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # A run is always matched as a whole, so the minimum can stand in the pattern.
    Rule("hex", r"[0-9a-f]{24,}"),
)
# From the BEGIN line to the END line. Without one, to the end of the key's lines,
# which may be quoted, indented or joined by written-out line breaks.
_KEY_GAP = r"(?:[\s>\"'+,]|\\[nr])"
_KEY_LINES = (
    rf"(?:{_KEY_GAP}*+(?:(?:Proc-Type|DEK-Info): [^\s\\]++|[A-Za-z0-9+/]{{30,}}+={{0,2}}+))*+"
    rf"(?:(?<=[A-Za-z0-9+/]{{30}})(?:[\r\n]|\\[nr])++[\x20\t>\"']*+[A-Za-z0-9+/]++={{0,2}}+(?![^\r\n\\\"']))?+"
)
MORE_RULES = (
    Rule(
        "private_key",
        rf"-----BEGIN [A-Z ]{{0,40}}PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{{0,40}}PRIVATE KEY-----|{_KEY_LINES})",
        version=2,
    ),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES
_SPANS = "array<struct<start:int,end:int>>"
LEDGER_SCHEMA = f"blob binary, scanned array<string>, findings map<string,{_SPANS}>"


def blob_address(text: Column) -> Column:
    """SHA-256 of the text; null counts as empty."""
    return F.unhex(F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256))


def address(documents: DataFrame) -> DataFrame:
    """Adds ``blob``, the SHA-256 of the text; null counts as empty."""
    return documents.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("blob", blob_address(F.col("text")))


def _in_blocks(items: Column) -> Column:
    """The array cut into about as many parts as each part has elements."""
    size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(items)))).cast("int")
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda start: F.slice(items, start, size))


def _running(blocks: Column, value: Callable[[Column], Column], merge: Callable[[Column, Column], Column]) -> Column:
    """For each element of ``blocks``, what ``merge`` makes of the values of all elements before it; 0 for the first.

    Arrays only grow to the length of one block, so long arrays take little
    more time per element than short ones.
    """

    def before(items: Column, start: Column, of: Callable[[Column], Column]) -> Column:
        first = F.struct(start.alias("total"), F.array().cast("array<int>").alias("seen"))
        return F.aggregate(
            items,
            first,
            lambda state, x: F.struct(merge(state["total"], of(x)).alias("total"), F.concat(state["seen"], F.array(state["total"])).alias("seen")),
            lambda state: state["seen"],
        )

    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, x: merge(total, value(x))))
    return F.zip_with(blocks, before(totals, F.lit(0), lambda total: total), lambda block, start: before(block, start, value))


def _spans(text: str, matches: str, rule: Rule) -> Column:
    """Start and end (exclusive), in characters, of the rule's matches in column ``text``.

    Cutting the text at the matches gives the pieces between them; adding up
    the lengths of pieces and matches gives the positions.
    """
    steps = F.zip_with(
        F.slice(F.split(F.col(text), rule.pattern, -1), F.lit(1), F.size(matches)),
        F.col(matches),
        lambda gap, match: F.struct(
            F.length(gap).alias("gap"),
            F.length(match).alias("size"),
            (F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least).alias("valid"),
        ),
    )

    def place(blocks: Column) -> Column:
        offsets = _running(blocks, lambda x: x["gap"] + x["size"], lambda total, n: total + n)
        placed = F.zip_with(
            F.flatten(blocks),
            F.flatten(offsets),
            lambda x, at: F.struct((at + x["gap"]).alias("start"), (at + x["gap"] + x["size"]).alias("end"), x["valid"].alias("valid")),
        )
        return F.transform(F.filter(placed, lambda x: x["valid"]), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))

    return F.when(F.size(matches) > 0, _with(steps, lambda found: _with(_in_blocks(found), place))).otherwise(F.array().cast(_SPANS))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def scan(addressed: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Ledger entries for the blobs and rule versions that ``ledger`` lacks.

    ``addressed`` has ``doc_id``, ``text`` and ``blob``. Returns one row per
    blob with anything left to scan: ``blob``, ``scanned`` (the rules applied
    now, as ``kind:version``) and ``findings`` (spans by ``kind:version``,
    rules that found something only). Append the rows to the ledger.
    """
    wanted = F.array(*(F.lit(r.key) for r in rules))
    blobs = addressed.groupBy("blob").agg(F.min("doc_id").alias("_from"))
    if ledger is None:
        todo = blobs.withColumn("scanned", wanted)
    else:
        done = ledger.select("blob", F.explode("scanned").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("done"))
        left = F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>")))
        todo = blobs.join(done, "blob", "left").withColumn("scanned", left).drop("done").where(F.size("scanned") > 0)
    todo = store_stage(todo.withColumnRenamed("blob", "_blob"), "unseen")
    texts = addressed.join(todo, (F.col("blob") == F.col("_blob")) & F.col("doc_id").eqNullSafe(F.col("_from")))
    matched = texts.select(
        "blob",
        "text",
        "scanned",
        *(
            F.when(F.array_contains("scanned", r.key), F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)))
            .otherwise(F.array().cast("array<string>"))
            .alias(f"m{i}")
            for i, r in enumerate(rules)
        ),
    )
    found = F.map_from_arrays(wanted, F.array(*(_spans("text", f"m{i}", r) for i, r in enumerate(rules))))
    entries = matched.select("blob", "scanned", F.map_filter(found, lambda _, spans: F.size(spans) > 0).alias("findings"))
    # Repeated rows can scan a blob twice, with the same findings.
    return entries.groupBy("blob").agg(F.any_value("scanned").alias("scanned"), F.any_value("findings").alias("findings"))


def find_secrets(documents: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> tuple[DataFrame, DataFrame]:
    """Secrets in every document, and the new ledger entries that this scan adds.

    ``documents`` needs ``doc_id`` and ``text``. The first result has one row
    per input row: ``doc_id``, ``blob`` and ``spans``, an array of (start, kind_rank,
    end, kind) in order of start, then of the rules. Positions count
    characters and ends are exclusive. Null and empty texts have no spans; an
    empty table gives no rows. Entries that ``ledger`` holds twice count once.
    """
    addressed = address(documents.select("doc_id", "text"))
    new = store_stage(scan(addressed, ledger, rules), "ledger")
    known = new if ledger is None else ledger.select(*new.columns).union(new)
    hits = known.where(F.size("findings") > 0).select("blob", F.explode("findings").alias("rule", "found")).where(F.col("rule").isin([r.key for r in rules]))
    once = hits.groupBy("blob", "rule").agg(F.any_value("found").alias("found"))
    spans = store_stage(once.groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list(_ranked(rules)))).alias("spans")), "findings")
    places = store_stage(addressed.select("doc_id", "blob"), "places")
    empty = F.array().cast(spans.schema["spans"].dataType)
    return places.join(spans, "blob", "left").select("doc_id", "blob", F.coalesce("spans", empty).alias("spans")), new


def _ranked(rules: Sequence[Rule]) -> Column:
    ranks = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.key), F.lit(i))))
    return F.transform(
        "found",
        lambda s: F.struct(
            s["start"].alias("start"), ranks[F.col("rule")].alias("kind_rank"), s["end"].alias("end"), F.split_part(F.col("rule"), F.lit(":"), F.lit(1)).alias("kind")
        ),
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of every span; overlapping spans become one.

    ``spans`` are in order of start. Each block of spans first gets its own
    part of the text, as finding a position takes longer the later it stands.
    """

    def replace(blocks: Column) -> Column:
        # The end of what is already replaced before each span.
        reached = _running(blocks, lambda s: s["end"], F.greatest)
        parts = F.zip_with(
            blocks,
            reached,
            lambda block, ends: F.struct(
                block.alias("spans"),
                ends.alias("ends"),
                ends[0].alias("from"),
                F.substring(text, ends[0] + 1, F.greatest(F.lit(0), F.element_at(block, -1)["start"] - ends[0])).alias("text"),
            ),
        )
        pieces = F.transform(
            parts,
            lambda part: F.array_join(
                F.zip_with(
                    part["spans"],
                    part["ends"],
                    lambda span, end: F.when(
                        span["start"] >= end, F.concat(F.substring(part["text"], end - part["from"] + 1, span["start"] - end), F.lit(mark))
                    ).otherwise(""),
                ),
                "",
            ),
        )
        last = F.array_max(F.transform(F.flatten(blocks), lambda s: s["end"]))
        return F.concat(F.array_join(pieces, ""), F.substring(text, last + 1, F.length(text)))

    return F.when(F.size(spans) > 0, _with(_in_blocks(spans), replace)).otherwise(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_new_secrets(documents: DataFrame, ledger: str) -> DataFrame:
    """Secrets in every document, as ``find_secrets`` returns them, with the ledger kept in folder ``ledger``.

    Texts scanned by an earlier run under the same rule versions are not
    scanned again. New entries are added to the folder, which is made if it
    does not exist. Runs that overlap or stop halfway may leave an entry twice
    or not at all; the next run then works from what is there.
    """
    spark = documents.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    known = None
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    found, new = find_secrets(documents, known)
    new.write.mode("append").parquet(ledger)
    return found


def secret_report(spark, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document of ``folder``: counts per basic kind, a digest of the basic spans, and all spans.

    With ``ledger``, a folder, only texts that no earlier run scanned are read in full.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_new_secrets(documents, ledger) if ledger else find_secrets(documents)[0]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind_rank"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *(count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
