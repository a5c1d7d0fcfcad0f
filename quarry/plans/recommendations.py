"""Recommend movies that a user has not rated, by factors learned from all ratings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import unit_hash
from quarry.plans.ratings import RATINGS, latest_ratings
from quarry.session import fresh_dir, work_root
from quarry.sources.files import read_table

#: Movies that every user chooses among first.
LONGEST = 2048
#: Users, and movies, that are compared as one group afterwards.
GROUP_ROWS = 4096
USERS_AT_ONCE = 512
#: Relative error allowed for products of 32-bit features.
ROUNDING = 1e-5


def tastes() -> ALS:
    """Factors of users and movies; users go by the numbers of :func:`numbered`."""
    return ALS(userCol="user_no", itemCol="movie_id", ratingCol="rating", rank=10, regParam=0.2, seed=42, coldStartStrategy="drop")


def numbered(values: DataFrame) -> DataFrame:
    """Number the distinct values of a single column from 0, as ``user_no``.

    Ids are 64 bits wide, the learner takes 32.  Each partition numbers its own
    values after those of the partitions before it."""
    own = values.distinct().withColumn("part", F.spark_partition_id()).checkpoint()
    counts = own.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(values.columns[0])) - 1
    return own.withColumn("place", place).join(starts, "part").select(values.columns[0], (F.col("start") + F.col("place")).cast("int").alias("user_no"))


def held_out_errors(valid: DataFrame, share: float = 0.2) -> DataFrame:
    """RMSE on a seeded share of the ratings, beside that of always predicting the mean."""
    held_out = unit_hash("held out", F.concat_ws(":", "user_id", "movie_id")) < share
    train = valid.where(~held_out)
    mean = train.agg(F.avg("rating")).first()[0]
    rmse = lambda guess: F.sqrt(F.avg((F.col("rating") - guess) ** 2))
    return tastes().fit(train).transform(valid.where(held_out)).agg(
        rmse(F.col("prediction")).alias("rmse"), rmse(F.lit(mean)).alias("mean_rmse"), F.count(F.lit(1)).alias("ratings"))


def matrix(lists: pa.Array, rows: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(rows, -1)


def at_least(users: np.ndarray, movies: np.ndarray, scores: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """User, movie and rating where ``scores``, the product of both, reaches the user's ``least``.

    A matrix product rounds equal movies differently, so it only picks the pairs
    and each one's rating is computed alone."""
    slack = ROUNDING * np.linalg.norm(users, axis=1) * np.linalg.norm(movies, axis=1).max()
    lowest = np.maximum(least - slack, np.finfo(np.float32).min)  # hidden pairs score minus infinity
    user, movie = np.divmod(np.flatnonzero(scores >= lowest[:, None]), len(movies))
    return user, movie, (users[user].astype(float) * movies[movie]).sum(axis=1).astype(np.float32)


def in_groups(rows: DataFrame, key: str) -> DataFrame:
    """Rows with similar ``key`` as one row of arrays; arrays in ``rows`` are strung together."""
    def pack(batches):
        for batch in batches:
            for at in range(0, len(batch), GROUP_ROWS):
                columns = {n: batch[n].slice(at, GROUP_ROWS) for n in batch.schema.names}
                flat = {n: c.flatten() if pa.types.is_list(c.type) else c for n, c in columns.items()}
                yield pa.record_batch({n: pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for n, c in flat.items()})

    types = ", ".join(f"{n} {kind if kind.startswith('array') else f'array<{kind}>'}" for n, kind in rows.dtypes)
    return rows.repartitionByRange(key).sortWithinPartitions(key).mapInArrow(pack, types)


def compare(batches):
    """Pairs of a group of users and a group of movies whose rating reaches the user's ``least``."""
    for batch in batches:
        for user_ids, features, least, movie_ids, factors in zip(*(batch[n] for n in ("user_id", "features", "least", "movie_id", "factors"))):
            user_ids, least, movie_ids = (x.values.to_numpy() for x in (user_ids, least, movie_ids))
            users, movies = features.values.to_numpy().reshape(len(user_ids), -1), factors.values.to_numpy().reshape(len(movie_ids), -1)
            for at in range(0, len(users), USERS_AT_ONCE):
                some, floor = users[at:at + USERS_AT_ONCE], least[at:at + USERS_AT_ONCE]
                user, movie, rating = at_least(some, movies, some @ movies.T, floor)
                yield pa.record_batch({"user_id": pa.array(user_ids[at + user]), "movie_id": pa.array(movie_ids[movie]), "rating": pa.array(rating)})


def unseen_recommendations(users: DataFrame, movies: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """The ``k`` best movies for each user, without those in ``seen`` (``user_id``, ``movie_id``).

    ``users`` and ``movies`` hold an id and ``features``; a predicted rating is
    the product of both.  It is at most the product of their lengths, so each
    user first chooses among the longest movies.  What they find there tells how
    long any other movie has to be to come before it, and only movies of that
    length are compared with them afterwards."""
    spark = users.sparkSession
    movies = movies.withColumn("length", F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))).checkpoint()
    first = movies.orderBy(F.desc("length"), "movie_id").limit(LONGEST + 1).collect()
    longest, following = first[:LONGEST], first[LONGEST:]
    if not longest:
        return spark.createDataFrame([], "user_id bigint, rank int, movie_id int, predicted_rating double")
    places = spark.createDataFrame([(r["movie_id"], i) for i, r in enumerate(longest)], "movie_id int, place int")
    known = seen.join(F.broadcast(places), "movie_id").groupBy("user_id").agg(F.collect_set("place").alias("seen"))
    ids, factors = np.array([r["movie_id"] for r in longest], np.int32), np.array([r["features"] for r in longest], np.float32)

    def choose(batches):
        for batch in batches:
            own, known = matrix(batch["features"], len(batch)), batch["seen"]
            for at in range(0, len(batch), USERS_AT_ONCE):
                some, hidden = own[at:at + USERS_AT_ONCE], known.slice(at, USERS_AT_ONCE)
                scores = some @ factors.T
                scores[np.repeat(np.arange(len(some)), hidden.value_lengths().to_numpy()), hidden.flatten().to_numpy()] = -np.inf
                kth = np.partition(scores, -k, axis=1)[:, -k] if k <= len(ids) else np.full(len(some), -np.inf, np.float32)
                user, movie, rating = at_least(some, factors, scores, kth)
                order = np.lexsort((ids[movie], -rating, user))
                user, movie, rating = user[order], movie[order], rating[order]
                best = np.arange(len(user)) - np.searchsorted(user, user) < k
                user, movie, rating = user[best], movie[best], rating[best]
                counts = np.bincount(user, minlength=len(some))
                ends = np.r_[0, np.cumsum(counts)].astype(np.int32)
                full, least = counts == k, np.full(len(some), -np.inf, np.float32)
                least[full] = rating[ends[1:][full] - 1]
                size = np.linalg.norm(some, axis=1)
                # A user without features rates all movies alike, so length excludes none of them.
                reach = np.divide(least, size, out=np.full(len(some), -np.inf, np.float32), where=size > 0) * (1 - ROUNDING)
                yield pa.record_batch({"user_id": batch["user_id"].slice(at, USERS_AT_ONCE), "features": batch["features"].slice(at, USERS_AT_ONCE),
                                       "least": pa.array(least), "reach": pa.array(reach.astype(float)), "movies": pa.ListArray.from_arrays(ends, ids[movie]),
                                       "ratings": pa.ListArray.from_arrays(ends, rating)})

    chosen = (users.join(known, "user_id", "left").select("user_id", "features", F.coalesce("seen", F.array().cast("array<int>")).alias("seen"))
              .mapInArrow(choose, "user_id bigint, features array<float>, least float, reach double, movies array<int>, ratings array<float>").checkpoint())
    found = chosen.select("user_id", F.inline(F.arrays_zip("movies", "ratings"))).toDF("user_id", "movie_id", "rating")
    undecided = chosen.where(F.col("reach") <= (following[0]["length"] if following else None))
    if not undecided.isEmpty():
        others = movies.join(F.broadcast(places), "movie_id", "left_anti").select("movie_id", F.col("features").alias("factors"), "length")
        groups = (in_groups(undecided.select("user_id", "features", "least", "reach"), "reach").withColumn("reach", F.array_min("reach"))
                  .join(in_groups(others, "length").withColumn("length", F.array_max("length")), F.col("length") >= F.col("reach")))
        found = found.union(groups.select("user_id", "features", "least", "movie_id", "factors")
                            .mapInArrow(compare, "user_id bigint, movie_id int, rating float").join(seen, ["user_id", "movie_id"], "left_anti"))
    order = Window.partitionBy("user_id").orderBy(F.desc("rating"), "movie_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "user_id", "rank", "movie_id", F.col("rating").cast("double").alias("predicted_rating"))


def movie_recommendations(spark: SparkSession, data_dir: str, k: int = 10, model_path: str | None = None) -> DataFrame:
    """The ``k`` unrated movies that each user would rate highest.

    The fitted model is saved at ``model_path`` (a new folder unless given); the
    view ``movie_recommendation_errors`` tells how well the method predicts
    held-out ratings."""
    work_root(spark)
    rows = read_table(spark, data_dir, RATINGS)
    valid = latest_ratings(rows.dropna()).where(F.col("rating").between(0.5, 5.0)).select("user_id", "movie_id", "rating").checkpoint()
    users = numbered(valid.select("user_id")).checkpoint()
    valid = valid.join(users, "user_id").checkpoint()
    errors = held_out_errors(valid)
    spark.createDataFrame(errors.collect(), errors.schema).createOrReplaceTempView("movie_recommendation_errors")
    model = tastes().fit(valid)
    model.write().overwrite().save(model_path or fresh_dir(spark, "movie_tastes"))
    known = model.userFactors.withColumnRenamed("id", "user_no").join(users, "user_no").select("user_id", "features")
    return unseen_recommendations(known, model.itemFactors.withColumnRenamed("id", "movie_id"),
                                  rows.select("user_id", "movie_id").dropna(), k)
