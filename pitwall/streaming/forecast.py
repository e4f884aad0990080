"""Position forecasts during a race, from stored driver models and the live stream of samples.

Each car's state is a ring of its last samples, as many as a window needs.  Whenever samples
arrive, the last one of each minute so far closes a window; the car's stored model says how
likely each position is a fixed number of samples later.  A minute that goes on in the next
micro-batch is forecast again, and the latest forecast of a minute counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitwall.functions.columns import round_half_even
from pitwall.plans import model as M
from pitwall.session import ensure_worker_imports, materialize, new_checkpoint_location
from pitwall.streaming.live import latest_per_key, run_available

SERIES = M.SERIES
SLICES = 6  # parts in which a stored race is replayed
MINUTE = [*SERIES, "minute"]
STATE = "ring binary"


def last_windows(samples: DataFrame, length: int) -> DataFrame:
    """For each car and minute that a micro-batch touches, the window that ends at its last row.

    ``samples`` is a stream of gold rows that arrive in the order of each car's session time.
    Returns the series, ``minute``, ``last_seq``, ``current_position`` and the mean and standard
    deviation of each feature over the last ``length`` rows; a car with fewer has no window yet.
    """
    ensure_worker_imports(samples.sparkSession)
    names = list(M.DYNAMIC)
    statistics = [f"{k}_{c}" for c in names for k in ("mean", "std")]
    found = T.StructType.fromDDL("minute long, last_seq long, current_position int")
    numbers = [T.StructField(name, T.DoubleType()) for name in statistics]
    found = T.StructType([*[samples.schema[c] for c in SERIES], *found, *numbers])

    def close(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = np.frombuffer(state.get[0]).reshape(-1, len(names)) if state.exists else np.empty((0, len(names)))
        rows = pd.concat(batches).sort_values(["session_time", "seq"])
        ring = np.concatenate([held, rows[names].to_numpy(np.float64)])
        state.update((ring[-(length - 1) :].tobytes(),))
        minute = (rows["session_time"] // 60).to_numpy(np.int64)
        ends = np.flatnonzero(np.diff(minute, append=-1))
        ends = ends[ends + len(held) + 1 >= length]
        windows = [ring[: end + len(held) + 1][-length:] for end in ends]
        last = rows.iloc[ends]
        yield pd.DataFrame(
            {
                **dict(zip(SERIES, key, strict=True)), "minute": minute[ends], "last_seq": last["seq"].to_numpy(),
                "current_position": last["position"].to_numpy(),
                **{f"mean_{c}": [w[:, i].mean() for w in windows] for i, c in enumerate(names)},
                **{f"std_{c}": [w[:, i].std() for w in windows] for i, c in enumerate(names)},
            },
            columns=found.names,
        )

    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names]
    rows = samples.select(*SERIES, "session_time", "seq", F.col("target_pos").alias("position"), *values)
    return rows.groupBy(*SERIES).applyInPandasWithState(close, found, STATE, "append", GroupStateTimeout.NoTimeout)


class DriverNetwork:
    """A stored driver model as plain arrays, small enough to travel with the tasks."""

    def __init__(self, model: PipelineModel, labels: list[int]):
        scaler, network = model.stages
        self.mean, deviation = scaler.mean.toArray(), scaler.std.toArray()
        self.scale = np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 0)
        self.hidden, self.hidden_bias = M.hidden_layer(model)
        rest = network.weights.toArray()[self.hidden.size + M.EMBEDDING :]
        self.out, self.out_bias = rest[: -M.CLASSES].reshape(M.EMBEDDING, M.CLASSES), rest[-M.CLASSES :]
        self.labels = labels

    def chances(self, features: np.ndarray) -> np.ndarray:
        """The probability of each label that the driver has held, adding up to 1."""
        units = 1 / (1 + np.exp(-((features - self.mean) * self.scale @ self.hidden + self.hidden_bias)))
        odds = (units @ self.out + self.out_bias)[self.labels]
        odds = np.exp(odds - odds.max())
        return odds / odds.sum()


def load_networks(spark: SparkSession, store: str) -> dict[str, DriverNetwork]:
    """All stored driver models; a few thousand numbers for each driver."""
    known = spark.read.json(f"{store}/manifest").select("driver_code", "labels").collect()
    return {r["driver_code"]: DriverNetwork(M.load_driver_model(store, r["driver_code"]), r["labels"]) for r in known}


def forecasts(samples: DataFrame, context: DataFrame, gold: DataFrame, store: str, length: int) -> DataFrame:
    """One row per forecast and position: how likely the driver is to hold it later.

    ``context`` has one row per series with its radio and social inputs (see
    :func:`pitwall.plans.model.series_context`), and ``gold`` names the columns of the features.
    Drivers without a stored model have no forecast.
    """
    networks = load_networks(samples.sparkSession, store)

    @F.pandas_udf("array<struct<label:int,chance:double>>")
    def chances(driver: pd.Series, features: pd.Series) -> pd.Series:
        rated = [(networks[d], networks[d].chances(x)) for d, x in zip(driver, features, strict=True)]
        return pd.Series([[{"label": i, "chance": p} for i, p in zip(n.labels, ps, strict=True)] for n, ps in rated], dtype=object)

    windows = last_windows(samples.where(F.col("driver_code").isin(list(networks))), length).join(context, SERIES)
    rated = windows.select(*MINUTE, "last_seq", "current_position", M.window_features(gold))
    each = rated.select(*MINUTE, "last_seq", "current_position", F.inline(chances("driver_code", "features")))
    position = (F.col("label") + 1).cast("int").alias("position")
    return each.select(*MINUTE, position, "last_seq", "current_position", round_half_even("chance", 4).alias("probability"))


def replay(rows: DataFrame, folder: str, slices: int = SLICES) -> None:
    """Write stored rows as a live feed would bring them: slice after slice of session time.

    A series stays in one file of each slice, so its rows are read in order.
    """
    first, last = rows.agg(F.min("session_time"), F.max("session_time")).first()
    part = F.least(F.floor((F.col("session_time") - first) / ((last - first or 1) / slices)), F.lit(slices - 1))
    for i in range(slices):
        rows.where(part == i).repartition(*SERIES).write.mode("append").parquet(folder)


def latest_forecasts(emitted: DataFrame) -> DataFrame:
    """The forecast that counts for each minute: that of the micro-batch that saw its last row."""
    return latest_per_key(emitted, [*MINUTE, "position"])


def live_position_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every minute of the latest season's races: each driver's chances 300 samples later.

    The models learn from earlier seasons only, are stored, and forecast after being loaded again.
    """
    gold = M.season_gold(spark, root)
    samples = materialize(M.window_samples(gold, M.SEASON_WINDOW, M.SEASON_HORIZON), "season-samples", by="driver_code")
    latest = samples.agg(F.max("race_year")).first()[0]
    store, feed = (new_checkpoint_location(spark, name) for name in ("position-models", "season-feed"))
    M.fit_driver_models(samples.where(F.col("race_year") < latest), store)
    live = gold.where(F.col("race_year") == latest)
    replay(live, feed)
    stream = spark.readStream.schema(live.schema).option("maxFilesPerTrigger", 20).parquet(feed)
    emitted = run_available(
        forecasts(stream, M.series_context(live), gold, store, M.SEASON_WINDOW), spark, "live_position_forecast"
    )
    return latest_forecasts(emitted)
