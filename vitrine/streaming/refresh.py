"""Incremental upkeep of the item feature table from appended source rows.

The nine sources are read as Structured Streaming file sources: every new
Parquet file dropped into a source folder is read once. A refresh

1. lands what has arrived: each micro-batch stores its rows in a fresh folder,
   those of the four order sources by order bucket
   (``pmod(xxhash64(order_id), buckets)``). Orders and items also add to an
   index from each product, seller and customer to the orders that use it;
2. finds the orders to recompute: those with new rows and, through the index,
   those that use a product, seller or customer with a new row. New points of
   a zip code lead to its customers and sellers, a new translation to the
   products of its category;
3. recomputes all feature rows of these orders once, from their stored rows,
   with the same steps as the batch build, and writes a new version of each
   bucket that holds one.

So rows may arrive in any order: once all input has been read, the table equals
the batch build over the complete tables.

Every micro-batch and every new table version is committed by a manifest that
names the stored folders, the version of every bucket and the folders that the
table does not hold yet. After a stop, streams resume from their checkpoints:
a micro-batch that is replayed writes new folders, and one whose manifest was
committed is skipped. Landed rows stay marked as new until a version with them
is committed. So no row is lost or doubled.

Readers only follow a committed manifest, so they never see a half-written
folder. Folders no manifest names are left for the table's owner to prune;
nothing here overwrites or deletes files.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.features import add_features, clean
from vitrine.operators.integrate import unify
from vitrine.session import prepare, scratch_dir
from vitrine.sources.raw import RawTables, source_path
from vitrine.sources.schemas import SCHEMAS, SOURCES
from vitrine.streaming.files import file_system, source_stream

ORDER_SOURCES = ("shop_orders", "order_items", "order_payments", "order_reviews")
# The keys by which order rows use lookup rows, by the source that brings them.
INDEXED = {"order_items": ("product_id", "seller_id"), "shop_orders": ("customer_id",)}
DEFAULT_BUCKETS = 64


def order_bucket(order_id: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("int")


def features_of(raw: RawTables) -> DataFrame:
    """The batch feature steps, applied to whatever rows ``raw`` holds."""
    return add_features(clean(unify(raw)))


class FeatureRefresher:
    """Keeps one feature table current with the files appended under ``data_dir``.

    ``state_dir`` holds the raw store, the stream checkpoints and the table
    versions; by default it is a folder of the session's shared checkpoint
    folder named after ``data_dir``. ``buckets`` sets the upsert grain: a
    refresh rewrites only the buckets of the orders it touched, so more
    buckets mean smaller rewrites for small batches.
    """

    def __init__(self, spark: SparkSession, data_dir: str, state_dir: str | None = None,
                 buckets: int = DEFAULT_BUCKETS):
        prepare(spark)
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        name = hashlib.sha256(self.data_dir.encode()).hexdigest()[:20]
        self.state = (state_dir or f"{scratch_dir(spark)}/vitrine-refresh/v2-{name}").rstrip("/")
        self.buckets = buckets
        self._committing = threading.Lock()

    # -- file system ---------------------------------------------------------
    def _hpath(self, path: str):
        return file_system(self.spark, path)[1]

    def _fs(self, path: str):
        return file_system(self.spark, path)[0]

    def _exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._hpath(path)))

    # -- manifest ------------------------------------------------------------
    def _manifest_dir(self) -> str:
        return f"{self.state}/table/_manifest"

    def manifest(self) -> dict:
        """The newest committed manifest (empty table before the first commit)."""
        folder = self._manifest_dir()
        empty = {"commit": 0, "buckets": {}, "done": {}, "raw": {}, "index": [], "new": {}}
        if not self._exists(folder):
            return empty
        names = [s.getPath().getName() for s in self._fs(folder).listStatus(self._hpath(folder))]
        commits = sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())
        if not commits:
            return empty
        path = self._hpath(f"{folder}/{commits[-1]:012d}.json")
        stream = self._fs(folder).open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def _commit(self, manifest: dict) -> None:
        """Write the manifest under a temporary name, then rename it into place."""
        folder = self._manifest_dir()
        fs = self._fs(folder)
        fs.mkdirs(self._hpath(folder))
        final = self._hpath(f"{folder}/{manifest['commit']:012d}.json")
        temp = self._hpath(f"{folder}/.{manifest['commit']:012d}.json.tmp")
        out = fs.create(temp, True)
        try:
            out.write(bytearray(json.dumps(manifest, sort_keys=True).encode()))
        finally:
            out.close()
        if fs.exists(final) or not fs.rename(temp, final):
            raise RuntimeError(f"could not commit manifest {final}")

    # -- raw store -----------------------------------------------------------
    def _fresh(self, kind: str, commit: int) -> str:
        return f"{kind}/attempt={commit:012d}-{uuid.uuid4().hex[:12]}"

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        """The rows of one source in some of its landed folders."""
        if not folders:
            return self.spark.createDataFrame([], SCHEMAS[name])
        schema = T.StructType([*SCHEMAS[name].fields, *([T.StructField("bucket", T.IntegerType())] if name in ORDER_SOURCES else [])])
        return self.spark.read.schema(schema).option("basePath", f"{self.state}/raw/{name}").parquet(*[f"{self.state}/{f}" for f in folders])

    def _empty_table(self) -> DataFrame:
        empty = RawTables(**{n: self.spark.createDataFrame([], SCHEMAS[n]) for n in SOURCES})
        return features_of(empty)

    def _bucket_path(self, folder: str, bucket: int) -> str:
        return f"{self.state}/{folder}/bucket={bucket}"

    def table(self) -> DataFrame:
        """The feature table as of the newest committed manifest."""
        current = self.manifest()["buckets"]
        columns = self._empty_table().columns
        if not current:
            return self._empty_table()
        paths = [self._bucket_path(v, int(b)) for b, v in sorted(current.items(), key=lambda kv: int(kv[0]))]
        return self.spark.read.option("basePath", f"{self.state}/table").parquet(*paths).select(*columns)

    # -- landing -----------------------------------------------------------------
    def _land(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Store a micro-batch, with its part of the index, and mark it as new."""
        before = self.manifest()
        if before["done"].get(name, -1) >= batch_id:
            return
        folder = self._fresh(f"raw/{name}", before["commit"] + 1)
        index = []
        if name in ORDER_SOURCES:
            rows = rows.withColumn("bucket", order_bucket(F.col("order_id"), self.buckets)).repartition("bucket")
            rows.write.mode("errorifexists").partitionBy("bucket").parquet(f"{self.state}/{folder}")
        else:
            rows.write.mode("errorifexists").parquet(f"{self.state}/{folder}")
        if name in INDEXED:
            index.append(self._fresh("index", before["commit"] + 1))
            uses = F.explode(F.array(*[F.struct(F.lit(key).alias("kind"), F.col(key).alias("key")) for key in INDEXED[name]]))
            used = self._read(name, [folder]).select("order_id", uses.alias("use")).select("order_id", "use.*").where("key is not null")
            used.distinct().sortWithinPartitions("key").write.mode("errorifexists").partitionBy("kind").parquet(f"{self.state}/{index[0]}")
        with self._committing:  # the streams of several sources land at the same time
            now = self.manifest()
            self._commit({**now, "commit": now["commit"] + 1, "done": {**now["done"], name: batch_id}, "index": now["index"] + index,
                          **{part: {**now[part], name: [*now[part].get(name, []), folder]} for part in ("raw", "new")}})

    # -- the table ---------------------------------------------------------------
    def _orders_using(self, now: dict) -> DataFrame:
        """Orders that use a new lookup row, whenever they arrived themselves."""
        new = {name: self._read(name, now["new"].get(name, [])) for name in SOURCES if name not in ORDER_SOURCES}
        every = {name: self._read(name, now["raw"].get(name, [])) for name in ("products", "sellers", "customers")}
        zips = new["geolocation"].select(F.col("geolocation_zip_code_prefix").alias("zip")).distinct()
        through = {
            "products": every["products"].join(new["category_translation"], "product_category_name", "left_semi"),
            "sellers": every["sellers"].join(zips, F.col("seller_zip_code_prefix") == zips["zip"], "left_semi"),
            "customers": every["customers"].join(zips, F.col("customer_zip_code_prefix") == zips["zip"], "left_semi"),
        }
        keys = [rows.select(F.lit(key).alias("kind"), F.col(key).alias("key")) for name, key in
                (("products", "product_id"), ("sellers", "seller_id"), ("customers", "customer_id")) for rows in (new[name], through[name])]
        index = self.spark.read.schema("order_id string, key string, kind string").option("basePath", f"{self.state}/index").parquet(*[f"{self.state}/{f}" for f in now["index"]])
        return index.join(reduce(DataFrame.union, keys), ["kind", "key"], "left_semi").select("order_id")

    def _refresh_table(self) -> None:
        """Recompute the orders that new rows touch and commit the table with them."""
        now = self.manifest()
        if not now["new"]:
            return
        touched = [self._read(name, now["new"][name]).select("order_id") for name in ORDER_SOURCES if name in now["new"]]
        if now["index"] and any(name not in ORDER_SOURCES for name in now["new"]) and now["buckets"]:
            touched.append(self._orders_using(now))
        after = {**now, "commit": now["commit"] + 1, "buckets": dict(now["buckets"]), "new": {}}
        if touched:
            path = f"{self.state}/{self._fresh('touched', after['commit'])}"
            reduce(DataFrame.union, touched).distinct().write.parquet(path)
            self._rewrite_buckets(self.spark.read.parquet(path), after)
        self._commit(after)

    def _rewrite_buckets(self, orders: DataFrame, after: dict) -> None:
        touched = sorted(r["bucket"] for r in orders.select(order_bucket(F.col("order_id"), self.buckets).alias("bucket")).distinct().collect())
        raw = {name: self._read(name, after["raw"].get(name, [])) for name in SOURCES}
        for name in ORDER_SOURCES:
            if name in after["raw"]:
                raw[name] = raw[name].where(F.col("bucket").isin(touched)).join(orders, "order_id", "left_semi")
        recomputed = features_of(RawTables(**{name: rows.select(*SCHEMAS[name].fieldNames()) for name, rows in raw.items()}))
        columns = recomputed.columns
        previous = [self._bucket_path(after["buckets"][str(b)], b) for b in touched if str(b) in after["buckets"]]
        if previous:
            stored = self.spark.read.option("basePath", f"{self.state}/table").parquet(*previous)
            recomputed = recomputed.unionByName(stored.select(*columns).join(orders, "order_id", "left_anti"))
        folder = self._fresh("table", after["commit"])
        recomputed.withColumn("bucket", order_bucket(F.col("order_id"), self.buckets)).write.mode(
            "errorifexists").partitionBy("bucket").parquet(f"{self.state}/{folder}")
        for b in touched:
            if self._exists(self._bucket_path(folder, b)):
                after["buckets"][str(b)] = folder

    # -- running -------------------------------------------------------------
    def run(self) -> DataFrame:
        """Read everything appended since the last run, then return the table. Sources without a folder yet are left for later."""
        streams = [
            source_stream(self.spark, self.data_dir, name).writeStream
            .foreachBatch(lambda rows, batch_id, source=name: self._land(source, rows, batch_id))
            .option("checkpointLocation", f"{self.state}/checkpoints/{name}")
            .trigger(availableNow=True)
            .queryName(f"refresh_{name}_{hashlib.sha256(self.state.encode()).hexdigest()[:8]}")
            .start()
            for name in SOURCES if self._exists(source_path(self.data_dir, name, "parquet"))
        ]
        for stream in streams:
            stream.awaitTermination()
        self._refresh_table()
        return self.table()


def refresh_item_features_incremental(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Bring the incrementally kept feature table up to date and return it."""
    return FeatureRefresher(spark, data_dir, state_dir=state_dir, buckets=buckets).run()
