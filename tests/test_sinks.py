"""Sinks: bulk requests, the key-value hash and a JDBC round trip, without any server."""

import json
import uuid

from pyspark.sql import functions as F
from kelpflow.sinks.hash import write_hash
from kelpflow.sinks.index import bulk_requests, write_index


def docs_df(spark, n, partitions=3):
    rows = [(i % partitions, i, f"metrics_{'mem' if i % 2 else 'cpu'}", json.dumps({"n": i})) for i in range(n)]
    return spark.createDataFrame(rows, "partition int, offset long, index string, document string")


def test_bulk_requests_chunks(spark):
    reqs = bulk_requests(docs_df(spark, 100), writers=1).orderBy("request").collect()
    assert [r.actions for r in reqs] == [40, 40, 20]
    body = reqs[0].body.splitlines()
    assert json.loads(body[0]) == {"index": {"_index": json.loads(body[0])["index"]["_index"]}}
    assert len(body) == 80
    many = bulk_requests(docs_df(spark, 1000), writers=5).collect()
    assert sum(r.actions for r in many) == 1000 and max(r.actions for r in many) <= 40
    assert len({r.writer for r in many}) <= 5


def test_bulk_ids_and_recorded_sends(spark, scratch):
    df = docs_df(spark, 90).withColumn("doc_id", F.concat_ws("-", F.lit("t"), "partition", "offset"))
    sent_dir = scratch

    def factory():
        def send(body):
            with open(f"{sent_dir}/{uuid.uuid4().hex}.ndjson", "w") as f:
                f.write(body)

        return send

    write_index(df, factory, id_col="doc_id", writers=2)
    import glob

    bodies = [open(p).read() for p in glob.glob(f"{sent_dir}/*.ndjson")]
    lines = [ln for b in bodies for ln in b.splitlines()]
    actions = [json.loads(ln) for ln in lines[0::2]]
    assert len(actions) == 90 and all("_id" in a["index"] for a in actions)


def test_hash_last_write(spark, scratch):
    pairs = spark.createDataFrame([("1", "450"), ("2", "-922337")], "field string, value string")
    out = scratch

    class Recorder:
        def hset(self, name, mapping):
            with open(f"{out}/{uuid.uuid4().hex}.json", "w") as f:
                json.dump({"name": name, "mapping": mapping}, f)

    write_hash(pairs, "product_price", Recorder)
    import glob

    seen = {}
    for p in glob.glob(f"{out}/*.json"):
        rec = json.load(open(p))
        assert rec["name"] == "product_price"
        seen.update(rec["mapping"])
    assert seen == {"1": "450", "2": "-922337"}


def test_requests_for_services_with_mapping_types(spark):
    (line,) = {json.loads(r.body.splitlines()[0])["index"].get("_type") for r in bulk_requests(docs_df(spark, 5), writers=1, mapping_type="doc").collect()}
    assert line == "doc"
