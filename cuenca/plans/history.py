"""Keep the price history up to date with the current price board.

The history is a one-time download, so monthly price series would end with it.
Each new board adds the reports that the history lacks; only those are written.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.operators.joins import broadcast_if_small
from cuenca.plans.marts import PRICE_GRAIN
from cuenca.session import default_warehouse
from cuenca.sources import publish
from cuenca.sources.schemas import PRECIOS_HISTORICOS
from cuenca.sources.tables import read_table, source_state, table_folders, table_path

log = logging.getLogger(__name__)

UPDATED = "precios_historicos_actualizado"


def missing_reports(history: DataFrame, board: DataFrame) -> DataFrame:
    """Rows of the board whose station, coordinates, product, tariff and effective time no history row has.

    NULLs are equal; repeated rows stay.  Report year and month come from the
    board's period text, and are NULL where it is not a month.  The long history
    is reduced to the reports that the board has too before anything is shuffled.
    """
    key = F.struct(*PRICE_GRAIN)
    asked = board.select(key.alias("clave")).distinct()
    known = history.select(key.alias("clave")).join(broadcast_if_small(asked), "clave", "left_semi").distinct()
    part = lambda i: F.regexp_extract("indice_tiempo", r"^([0-9]{4})-(0?[1-9]|1[0-2])$", i)
    period = {"anio": part(1), "mes": part(2)}
    columns = [F.when(period[c] != "", period[c]).cast(t).alias(c) if c in period else F.col(c) for c, t in PRECIOS_HISTORICOS]
    return board.withColumn("clave", key).join(known, "clave", "left_anti").select(*columns)


def update_history(history: DataFrame, board: DataFrame, root: str, start: Sequence[str]) -> publish.Published:
    """Add the board's new reports to the table at ``root``, which begins with the history in the folders ``start``.

    ``history`` is read until the table exists.  A stopped run leaves the table as
    it was, and a repeated one adds nothing.
    """
    spark = history.sparkSession
    if publish.is_published(spark, root):
        history = publish.read_published(spark, root)
    done = publish.extend(missing_reports(history, board), root, start)
    log.info("added %s reports to %s", done.rows, root)
    return done


def historico_precios_actualizado(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """The price history with the reports that only the current board has, published as a table in ``warehouse``."""
    name = "precios_historicos_raw"
    root = f"{warehouse or default_warehouse(spark, base)}/historico/{source_state(spark, base, name)}/{UPDATED}.parquet"
    update_history(read_table(spark, base, name), read_table(spark, base, "precios_surtidor"), root, table_folders(spark, base, name))
    return publish.read_published(spark, root).select(*[F.col(c).cast(t).alias(c) for c, t in PRECIOS_HISTORICOS])
