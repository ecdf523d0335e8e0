"""Price analytics on what was in force when, where and next to whom."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuenca.operators.asof import as_of_join, carry_last
from cuenca.operators.joins import attach_scalars, broadcast_if_small
from cuenca.plans.panels import SERIES, trusted_reports
from cuenca.plans.staging import stg_brent

EARTH_KM = 6371.0
# A brand follows another one if it moves within this time.
FOLLOWING_HOURS = 168
# Changes of a town are compared in blocks of so many days.
BLOCK_DAYS = 182


def is_finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def precio_en_vigor_diario(raw_hist: DataFrame) -> DataFrame:
    """Mean price in force per product and calendar day, each station's tariff counting once.

    A price stays in force until the next report of its series.  So a report
    changes the day's total by its difference to the price before, and running
    totals over the days give every mean without a row per series and day.
    """
    kept = trusted_reports(raw_hist).where("precio is not null and fecha_vigencia is not null")
    last = kept.groupBy(*SERIES, F.to_date("fecha_vigencia").alias("fecha")).agg(
        F.max(F.struct("fecha_vigencia", "precio"))["precio"].alias("precio"))
    before = F.lag("precio").over(Window.partitionBy(*SERIES).orderBy("fecha"))
    changes = (last.withColumn("antes", before)
               .groupBy("idproducto", "fecha")
               .agg(F.sum(F.col("precio") - F.coalesce("antes", F.lit(0.0))).alias("cambio"),
                    F.count_if(F.col("antes").isNull()).alias("nuevas")))
    # Days without reports change nothing, but have a row.
    spans = attach_scalars(changes.groupBy("idproducto").agg(F.min("fecha").alias("desde")), changes.agg(F.max("fecha").alias("hasta")))
    days = spans.select(
        "idproducto", F.explode(F.sequence("desde", "hasta")).alias("fecha"), F.lit(0.0).alias("cambio"), F.lit(0).alias("nuevas"))
    running = Window.partitionBy("idproducto").orderBy("fecha")
    return (changes.unionByName(days).groupBy("idproducto", "fecha").agg(F.sum("cambio").alias("cambio"), F.sum("nuevas").alias("nuevas"))
            .withColumn("n_series", F.sum("nuevas").over(running))
            .select("idproducto", "fecha", (F.sum("cambio").over(running) / F.col("n_series")).alias("precio_promedio"), "n_series"))


def traslado_brent_surtidor(raw_hist: DataFrame, raw_brent: DataFrame) -> DataFrame:
    """Every pump-price report with the Brent price in force that day, and both changes since the report before.

    The Brent price is looked up once per calendar day, so the reports themselves
    are only joined by day.
    """
    kept = trusted_reports(raw_hist).where(is_finite("precio") & F.col("fecha_vigencia").isNotNull())
    reports = kept.groupBy(*SERIES, "fecha_vigencia").agg(F.max("precio").alias("precio"))
    days = kept.select(F.to_date("fecha_vigencia").alias("dia")).distinct()
    brent = as_of_join(days, stg_brent(raw_brent).withColumnRenamed("fecha", "brent_fecha"), "dia", "brent_fecha")
    priced = (reports.withColumn("dia", F.to_date("fecha_vigencia")).join(broadcast_if_small(brent), "dia")
              .select(*SERIES, "fecha_vigencia", F.struct("precio", "brent_fecha", "precio_usd_barril").alias("ahora")))
    compared = carry_last(priced, "ahora", "fecha_vigencia", "antes", SERIES)
    change = lambda c: F.try_divide(F.col(f"ahora.{c}") - F.col(f"antes.{c}"), F.col(f"antes.{c}"))
    return compared.select(*SERIES, "fecha_vigencia", "ahora.*", change("precio").alias("variacion_precio"),
                           change("precio_usd_barril").alias("variacion_brent"))


def brecha_precio_5km(raw_prices: DataFrame, km: float = 5.0, most: int = 2000) -> DataFrame:
    """Each station's current price against the cheapest one within ``km``, per product and tariff.

    Stations are placed on a sphere in space and dealt into cubes with sides of
    twice the distance, so that each reaches into eight cubes at most, wherever
    it is.  A station looks for others in its own cube only, where all that are
    near enough have been copied.  Cubes with more than ``most`` stations are
    dealt out to several tasks.
    """
    station = ["idempresa", "latitud", "longitud"]
    offer = ["idproducto", "idtipohorario"]
    current = (raw_prices.where(is_finite("precio") & (F.col("precio") > 0) & F.col("fecha_vigencia").isNotNull()
                                & F.col("latitud").between(-90, 90) & F.col("longitud").between(-180, 180))
               .groupBy(*station, *offer).agg(F.max(F.struct("fecha_vigencia", "precio"))["precio"].alias("precio")))
    lat, lon = F.radians("latitud"), F.radians("longitud")
    place = [EARTH_KM * F.cos(lat) * F.cos(lon), EARTH_KM * F.cos(lat) * F.sin(lon), EARTH_KM * F.sin(lat)]
    # A little more than needed, for rounding; the exact distance decides.
    reach, side = km * 1.001, km * 2.002
    cube = lambda shift: [F.floor((axis + shift) / side) for axis in place]
    group = lambda *axes: F.struct(*[a.alias(n) for a, n in zip(axes, "xyz")], *offer)

    own = current.withColumn("cubo", group(*cube(0)))
    crowd = own.groupBy("cubo").agg(F.ceil(F.count("*") / most).alias("partes"))
    own = own.join(crowd, "cubo").withColumn("parte", F.pmod(F.xxhash64(*station), F.col("partes"))).drop("partes")
    others = current.select(F.struct(*station).alias("otra"), F.col("precio").alias("otro_precio"), *offer,
                            *[F.array_distinct(F.array(low, high)).alias(n) for low, high, n in zip(cube(-reach), cube(reach), "xyz")])
    for axis in "xyz":
        others = others.withColumn(axis, F.explode(axis))
    others = (others.withColumn("cubo", group(*[F.col(a) for a in "xyz"])).join(crowd, "cubo")
              .select("cubo", F.explode(F.sequence(F.lit(0).cast("long"), F.col("partes") - 1)).alias("parte"), "otra", "otro_precio"))

    near = own.join(others, ["cubo", "parte"]).where(_km_apart(F.col("otra")) <= km)
    found = near.groupBy(*station, *offer, "precio").agg(F.min("otro_precio").alias("precio_minimo"), F.count("*").alias("n"))
    return found.select(*station, *offer, "precio", "precio_minimo", (F.col("precio") - F.col("precio_minimo")).alias("brecha"),
                        (F.col("n") - 1).alias("n_competidores"))


def _km_apart(other: Column) -> Column:
    """Great-circle distance between a row's coordinates and those of ``other`` (haversine formula)."""
    lat, lon = F.radians("latitud"), F.radians("longitud")
    other_lat, other_lon = F.radians(other["latitud"]), F.radians(other["longitud"])
    half = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def liderazgo_precios_bandera(raw_hist: DataFrame) -> DataFrame:
    """How often a brand's price changes are followed by another brand in the same town, and how fast.

    Changes are dealt out by town, product, direction and block of days, and each
    block also gets the changes of the week after it.  There one pass from the last
    change to the first knows the next change of every brand, so changes are never
    copied for each brand that could follow.
    """
    fold = lambda c: F.upper(F.trim(c))
    kept = (trusted_reports(raw_hist).where(is_finite("precio") & F.col("fecha_vigencia").isNotNull() & F.col("provincia").isNotNull()
                                            & F.col("localidad").isNotNull() & F.col("empresabandera").isNotNull())
            .select(F.struct(fold("provincia").alias("provincia"), fold("localidad").alias("localidad")).alias("pueblo"),
                    F.col("empresabandera").alias("bandera"), *SERIES, "fecha_vigencia", "precio"))
    moves = carry_last(kept, "precio", "fecha_vigencia", "antes", ["pueblo", "bandera", *SERIES], greatest=True).where("precio != antes")

    block = lambda days_before: F.floor((F.unix_date(F.to_date("fecha_vigencia")) - days_before) / BLOCK_DAYS)
    market = F.struct("pueblo", "idproducto").alias("mercado")
    dealt = (moves.withColumn("bloque", F.explode(F.array_distinct(F.array(block(0), block(FOLLOWING_HOURS // 24)))))
             .select(F.struct(market, (F.col("precio") > F.col("antes")).alias("sube"), "bloque").alias("parte"), "bandera", "fecha_vigencia")
             .repartition("parte"))
    own = (block(0) == F.col("parte.bloque")).alias("propio")
    backwards = Window.partitionBy("parte").orderBy(F.desc("fecha_vigencia"))
    followed = (dealt.select((F.row_number().over(backwards) == 1).alias("primero"), F.col("parte.mercado.idproducto").alias("idproducto"),
                             "bandera", "fecha_vigencia", own)
                .mapInArrow(_first_followers, "idproducto long, bandera string, bandera_seguidora string, n_seguidos long, horas double"))

    changes = dealt.groupBy("parte", "bandera").agg(F.count_if(own).alias("n")).groupBy(F.col("parte.mercado").alias("mercado"), "bandera").agg(
        F.sum("n").alias("n"))
    present = kept.select(market, "bandera").distinct()
    pairs = present.join(present.withColumnRenamed("bandera", "bandera_seguidora"), "mercado").where("bandera != bandera_seguidora")
    # Brands that never moved have a row too.
    counted = pairs.join(changes, ["mercado", "bandera"], "left").select(
        "mercado.idproducto", "bandera", "bandera_seguidora", F.coalesce("n", F.lit(0)).alias("n_cambios"))
    return (counted.unionByName(followed, allowMissingColumns=True).groupBy("idproducto", "bandera", "bandera_seguidora")
            .agg(F.sum("n_cambios").alias("n_cambios"), F.coalesce(F.sum("n_seguidos"), F.lit(0)).alias("n_seguidos"),
                 F.try_divide(F.sum("horas"), F.sum("n_seguidos")).alias("horas_promedio")))


def _first_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, per product and pair of brands, the changes that the second brand follows in time, and add up the hours.

    Rows come part by part (``primero`` marks the first of each), the latest change
    first.  Only rows that are ``propio`` ask for followers.
    """
    known = None                     # of the part that the last batch ended in: the rows that later ones may need
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([batch] if known is None else [known, batch]).combine_chunks()
        brands = rows["bandera"].combine_chunks().dictionary_encode()
        products = rows["idproducto"].combine_chunks().dictionary_encode(null_encoding="encode")
        brand, names = brands.indices.to_numpy(), brands.dictionary
        product = products.indices.to_numpy().astype(np.int64)
        time = rows["fecha_vigencia"].cast(pa.int64()).to_numpy()
        starts, asks = (rows[c].to_numpy(zero_copy_only=False) for c in ("primero", "propio"))

        at = np.arange(len(rows))
        part = np.maximum.accumulate(np.where(starts, at, 0))
        # A change at the same time does not follow, so each row looks at those before its time's first row.
        first = np.maximum.accumulate(np.where(starts | (time != np.roll(time, 1)), at, 0))
        needed = []
        for follower in range(len(names)):
            last = np.concatenate([[-1], np.maximum.accumulate(np.where(brand == follower, at, -1))])
            next_one = last[first]
            needed += [i for i in (last[-1], next_one[-1]) if i >= part[-1]]
            found = np.flatnonzero(asks & (brand != follower) & (next_one >= part))
            wait = time[next_one[found]] - time[found]
            found, wait = found[wait <= FOLLOWING_HOURS * 3_600_000_000], wait[wait <= FOLLOWING_HOURS * 3_600_000_000]
            pair, same, n = np.unique(product[found] * len(names) + brand[found], return_inverse=True, return_counts=True)
            yield pa.record_batch({
                "idproducto": products.dictionary.take(pa.array(pair // len(names))), "bandera": names.take(pa.array(pair % len(names))),
                "bandera_seguidora": names.take(pa.array(np.full(len(pair), follower))), "n_seguidos": pa.array(n, pa.int64()),
                "horas": pa.array(np.bincount(same, wait / 3.6e9, len(pair)), pa.float64())})
        known = rows.take(pa.array(np.unique(needed)))
        known = known.set_column(known.column_names.index("propio"), "propio", pa.array(np.zeros(len(known), bool))).combine_chunks().to_batches()[0]
