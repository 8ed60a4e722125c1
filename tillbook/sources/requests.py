"""The request log: typed payloads per kind, deduplication and quarantine.

Requests arrive as (request_id, kind, submitted_at, payload JSON text).  A
delivery may repeat as an identical row; request_id alone defines the order
in which requests apply, never submitted_at.  Payload fields that hold money
or quantities are read as text and converted with exact rules by the jobs
that apply them, so ``"2"`` and ``2`` read alike and nothing is rounded.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.sources.tables import SCHEMAS

REQUEST_SCHEMA = SCHEMAS["requests"]
_S, _B = T.StringType(), T.BooleanType()


def _payload(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Payload schema of every kind the jobs know.  Ids and amounts are text here;
# ``typed_requests`` converts them.
PAYLOAD_SCHEMAS: dict[str, T.StructType] = {
    "ORDER": _payload(("customer_id", _S), ("items", _S)),
    "PAY": _payload(("order_id", _S), ("method", _S), ("reference", _S), ("approved", _B)),
    "CANCEL": _payload(("order_id", _S)),
    "TRANSFER": _payload(("from_account", _S), ("to_account", _S), ("amount", _S), ("description", _S)),
    "ADJUST": _payload(("account", _S), ("delta", _S)),
    "BOOK": _payload(("patient_id", _S), ("doctor_id", _S), ("starts_at", _S), ("reason", _S)),
    "TREAT": _payload(("visit_id", _S), ("description", _S), ("start_date", _S), ("end_date", _S),
                      ("cost", _S)),
}
KINDS = tuple(PAYLOAD_SCHEMAS)

# Basket items as stored in an ORDER payload; quantity stays text.
ITEM_SCHEMA = _payload(("code", _S), ("quantity", _S))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Each request once: repeated deliveries are identical rows."""
    return requests.dropDuplicates(["request_id"])


# A complete JSON text literal: no control characters, and backslashes only before another character.
_LITERAL = r'"[^"\\\x00-\x1f]*+(?:\\.[^"\\\x00-\x1f]*+)*+"'


def readable(payload) -> "F.Column":
    """True when the payload is one complete, well-formed JSON object and nothing else.

    A repeated key is well-formed.  Spark's JSON functions stop at the end of a
    value and take single quotes, so the payload must also stand alone as an
    array's only item and as a member's value, and have no quote outside its
    text literals.
    """
    item = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    member = F.size(F.json_object_keys(F.concat(F.lit('{"p":'), payload, F.lit("}")))) == 1
    quoted = F.regexp_replace(payload, _LITERAL, "").rlike("[\"']")
    return F.coalesce(F.json_object_keys(payload).isNotNull() & item & member & ~quoted, F.lit(False))


def classify_requests(requests: DataFrame) -> DataFrame:
    """request_id, kind, submitted_at, valid, problem for each distinct request."""
    ok_kind = F.col("kind").isin(*KINDS)
    ok_payload = readable(F.col("payload"))
    problem = (F.when(~ok_kind | F.col("kind").isNull(), F.lit("UNKNOWN_KIND"))
               .when(~ok_payload, F.lit("BAD_PAYLOAD")))
    return (distinct_requests(requests)
            .select("request_id", "kind", "submitted_at", "payload",
                    (ok_kind & ok_payload).alias("valid"), problem.alias("problem")))


class PublishedRequests(NamedTuple):
    """A log that :func:`publish_parsed_requests` has written to ``folder``."""
    spark: SparkSession
    folder: str

    def typed(self, kind: str) -> DataFrame:
        payload = PAYLOAD_SCHEMAS[kind]
        head = T.StructType([REQUEST_SCHEMA["request_id"], REQUEST_SCHEMA["submitted_at"]])
        good = (self.spark.read.schema(T.StructType(head.fields + payload.fields))
                .parquet(f"{self.folder}/requests_{kind.lower()}").withColumn("readable", F.lit(True)))
        bad = (self.spark.read.schema(REQUEST_SCHEMA).parquet(f"{self.folder}/quarantine")
               .where(F.col("kind") == kind).select(*head.names, F.lit(False).alias("readable")))
        return (good.unionByName(bad, allowMissingColumns=True)
                .select(*head.names, "readable", *payload.names))


def typed_requests(requests: DataFrame | PublishedRequests, kind: str) -> DataFrame:
    """Distinct requests of one kind with payload fields as columns.

    ``readable`` is false when the payload is not a well-formed JSON object;
    all payload columns are then null.  A published log isn't parsed again:
    its tables hold these rows.
    """
    if isinstance(requests, PublishedRequests):
        return requests.typed(kind)
    r = distinct_requests(requests.where(F.col("kind") == kind))
    ok = readable(F.col("payload"))
    parsed = F.when(ok, F.from_json("payload", PAYLOAD_SCHEMAS[kind]))
    return (r.select("request_id", "submitted_at", ok.alias("readable"), parsed.alias("_p"))
            .select("request_id", "submitted_at", "readable", "_p.*"))


def parse_requests_of(requests: DataFrame) -> DataFrame:
    """The classified request log (one row per distinct request)."""
    return classify_requests(requests).drop("payload")


def publish_parsed_requests(requests: DataFrame, out_dir: str) -> DataFrame:
    """Write one typed table per kind and a quarantine of unusable rows.

    The classified log is materialised once to ``out_dir``/classified and
    every output is derived from that copy, so all tables agree.  Returns
    the classified log read back.
    """
    spark = requests.sparkSession
    classify_requests(requests).write.mode("errorifexists").parquet(f"{out_dir}/classified")
    classified = spark.read.parquet(f"{out_dir}/classified")
    (classified.where(~F.col("valid")).select("request_id", "kind", "submitted_at", "payload", "problem")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    good = classified.where(F.col("valid"))
    for kind, schema in PAYLOAD_SCHEMAS.items():
        (good.where(F.col("kind") == kind)
         .select("request_id", "submitted_at", F.from_json("payload", schema).alias("_p"))
         .select("request_id", "submitted_at", "_p.*")
         .write.mode("errorifexists").parquet(f"{out_dir}/requests_{kind.lower()}"))
    return classified.drop("payload")


def parse_requests(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify the stored request log and publish typed tables per kind.

    Returns one row per distinct request: request_id, kind, submitted_at,
    valid, problem.
    """
    from tillbook.session import run_dir
    from tillbook.sources.tables import read_table

    return publish_parsed_requests(read_table(spark, data_dir, "requests"),
                                   out_dir or run_dir(spark, "parse_requests"))


# The same classification in plain SQL over a table named requests.
PARSE_REQUESTS_SQL = """
SELECT DISTINCT request_id, kind, submitted_at,
       (kind IN ('ORDER', 'PAY', 'CANCEL', 'TRANSFER', 'ADJUST', 'BOOK', 'TREAT')
        AND payload IS NOT NULL AND json_valid(payload) AND json_type(TRY_CAST(payload AS JSON)) = 'OBJECT') AS valid,
       CASE WHEN kind IS NULL OR kind NOT IN ('ORDER', 'PAY', 'CANCEL', 'TRANSFER', 'ADJUST', 'BOOK', 'TREAT')
            THEN 'UNKNOWN_KIND'
            WHEN payload IS NULL OR NOT json_valid(payload) OR json_type(TRY_CAST(payload AS JSON)) <> 'OBJECT'
            THEN 'BAD_PAYLOAD' END AS problem
FROM requests
"""
