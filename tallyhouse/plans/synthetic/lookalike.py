"""Generate synthetic data with the skew, timing and retention of the source tables, but no real users."""

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    date_add,
    date_diff,
    expr,
    floor,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from tallyhouse.defaults import SEED, TODAY
from tallyhouse.functions import identities
from tallyhouse.functions.dates import (
    truncate_to_day,
    timestamp_ntz_literal,
    make_seconds_interval,
)
from tallyhouse.functions.draws import Dice, element
from tallyhouse.operators.frames import stack
from tallyhouse.operators.numbering import expand
from tallyhouse.operators.skew import lookup
from tallyhouse.plans.synthetic import records
from tallyhouse.plans.synthetic.profile import DataProfile, fit_profile
from tallyhouse.schemas import LIST, TODO, USER, Entity
from tallyhouse.session import setting
from tallyhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tallyhouse.sources.tables import Source, conform_to_schema, write_tables


def generate_lookalike_dataset(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    scale: float = 1.0,
    seed: int = SEED,
    today: date = TODAY,
) -> DataFrame:
    """Profile the source and write ``scale`` times as many users, with lists and todos, to a new ``target``.

    The generated tables preserve sign-up growth, user and list skew, retention, daily and weekly
    seasonality, common texts and completion times. They satisfy every constraint and their timestamps
    are chronologically consistent. Returns the union of the generated tables.
    """
    target = target or create_scratch_folder(spark, "lookalike")
    with scratch_scope(), setting(spark, "spark.sql.parquet.compression.codec", "zstd"):
        profile = fit_profile(spark, source, today)
        user_specs = materialize(
            _generate_users(_scale_user_segments(profile, scale, seed), seed, today)
        )
        lists = materialize(_generate_lists(user_specs, profile, seed))
        users = user_specs.withColumnRenamed("creator_id", "id").withColumns(
            records.identity(seed, col("id"))
        )
        todos = _generate_timed_todos(
            _generate_visits(user_specs, profile, seed), profile, seed
        )
        tables = {
            USER: users,
            LIST: lists,
            TODO: _assign_todos_to_lists(todos, lists, profile, seed),
        }
        write_tables(
            spark,
            target,
            {
                entity.table: conform_to_schema(df, entity.schema)
                for entity, df in tables.items()
            },
        )
    return records.stacked_records(spark, target)


def _scale_user_segments(profile: DataProfile, scale: float, seed: int) -> DataFrame:
    """Scale each user segment and assign the starting ids for its users, lists and todos."""
    segment_keys = ("cohort_month", "todos", "lifetime_days")
    rounding_offset = Dice(seed, "kind", xxhash64(*segment_keys)).fraction("remainder")
    scaled_columns = {
        "users": floor(col("users") * scale + rounding_offset),
        "lists": greatest("lists", least("todos", lit(1))),
        "visits": least(F.round("visits").cast("bigint"), "todos"),
    }
    id_range_sizes = {
        "first_user": col("users"),
        "first_list": floor(col("users") * col("lists")),
        "first_todo": col("users") * col("todos"),
    }
    # An unpartitioned window is safe here because the number of user segments is bounded.
    preceding_window = Window.orderBy(*segment_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_ids = {
        name: 1 + coalesce(F.sum(size).over(preceding_window), lit(0))
        for name, size in id_range_sizes.items()
    }
    return materialize(profile.kinds.withColumns(scaled_columns).withColumns(first_ids))


def _generate_users(kinds: DataFrame, seed: int, today: date) -> DataFrame:
    """Generate one row per user, with timestamps, usage statistics and id ranges for their lists and todos."""
    rng = Dice(seed, USER.name, "creator_id")
    user_index = col("number")
    max_timestamp = timestamp_ntz_literal(today) - make_seconds_interval(1)
    month_start, next_month = (
        add_months("cohort_month", months).cast("timestamp_ntz") for months in (0, 1)
    )
    registered_at = rng.time_between(
        "registration",
        month_start,
        least(next_month - make_seconds_interval(1), max_timestamp),
    )
    lifetime = F.round(
        col("lifetime_days") * F.pow(2.0, (rng.fraction("lifetime") - 0.5) / 2)
    ).cast("int")
    last_login = date_add(truncate_to_day("registration_dt"), lifetime + 1).cast(
        "timestamp_ntz"
    ) - make_seconds_interval(1)
    list_offset = floor(user_index * col("lists"))
    user_columns = {
        "last_login_dt": greatest(least(last_login, max_timestamp), "registration_dt"),
        "first_list": col("first_list") + list_offset,
        "lists": floor((user_index + 1) * col("lists")) - list_offset,
        "first_todo": col("first_todo") + user_index * col("todos"),
    }
    return (
        expand(kinds, col("users"), "number")
        .withColumn("creator_id", col("first_user") + user_index)
        .withColumn("registration_dt", registered_at)
        .withColumns(user_columns)
        .drop("number", "users", "first_user", "cohort_month", "lifetime_days")
    )


def _generate_lists(
    user_specs: DataFrame, profile: DataProfile, seed: int
) -> DataFrame:
    """Generate each user's lists at even intervals over their lifetime, starting at registration."""
    lifetime = col("last_login_dt") - col("registration_dt")
    lists = expand(user_specs, col("lists"), "number").select(
        (col("first_list") + col("number")).alias("id"),
        (col("registration_dt") + lifetime * (col("number") / col("lists"))).alias(
            "created_at"
        ),
        "creator_id",
    )
    return _with_sampled_text(lists, LIST, profile.titles, seed)


def _generate_visits(
    user_specs: DataFrame, profile: DataProfile, seed: int
) -> DataFrame:
    """Distribute each user's todos across visits, sampling each visit's ``day`` from its slice of their lifetime.

    The first visit is on the registration date and the last on the last login date. Intermediate visits
    on low-traffic weekdays may move to a nearby day (rejection sampling) to reproduce weekly seasonality.
    """
    first_day = truncate_to_day("registration_dt")
    last_day = truncate_to_day("last_login_dt")
    rng = Dice(seed, "visit", xxhash64("creator_id", "visit"))
    visit_index = col("visit")
    visit_count = col("visits")
    day_offset = floor(
        (date_diff(last_day, first_day) + 1)
        * (visit_index + rng.fraction("day"))
        / visit_count
    )
    max_weekday_count = max(profile.weekdays.values(), default=1)
    acceptance_rates = [
        profile.weekdays.get(weekday, 0) / max_weekday_count for weekday in range(7)
    ]
    visit_days = expand(user_specs, visit_count, "visit").withColumn(
        "day", date_add(first_day, day_offset.cast("int"))
    )
    nearby_days = [
        date_add("day", (rng.below(f"shift/{attempt}", 7) - 3).cast("int"))
        for attempt in range(3)
    ]
    accepted_days = (
        when(
            rng.chance(f"accepts/{attempt}", element(acceptance_rates, F.weekday(day))),
            day,
        )
        for attempt, day in enumerate([col("day"), *nearby_days])
    )
    clamped_day = least(greatest(coalesce(*accepted_days, "day"), first_day), last_day)
    todo_offset, next_todo_offset = (
        expr(f"(visit + {step}) * todos div visits") for step in (0, 1)
    )
    return visit_days.withColumns(
        {
            "day": when(visit_index == visit_count - 1, last_day)
            .when(visit_index == 0, first_day)
            .otherwise(clamped_day),
            "first_todo": col("first_todo") + todo_offset,
            "todos": next_todo_offset - todo_offset,
        }
    ).drop("visit", "visits")


def _generate_timed_todos(
    visits: DataFrame, profile: DataProfile, seed: int
) -> DataFrame:
    """Generate one row per todo, with its ``id``, timestamps and completion status."""
    rng = Dice(seed, TODO.name)
    time_of_day = 3600 * rng.weighted("hour", profile.hours or {0: 1}) + rng.below(
        "second", 3600
    )
    delay = F.pow(
        2.0,
        rng.weighted("delay", profile.finish_delays or {0: 1})
        + rng.fraction("delay/within"),
    )
    created_at = greatest(
        col("day").cast("timestamp_ntz") + make_seconds_interval(time_of_day),
        "registration_dt",
    )
    finished_at = least(
        col("created_at") + make_seconds_interval(floor(delay)), "last_login_dt"
    )
    return (
        expand(visits, col("todos"), "number", start=col("first_todo"))
        .withColumn("id", col("first_todo") + col("number"))
        .withColumn("created_at", created_at)
        .withColumn("is_finished", rng.chance("is_finished", col("finished_share")))
        .withColumn("finished_at", when(col("is_finished"), finished_at))
    )


def _assign_todos_to_lists(
    todos: DataFrame, lists: DataFrame, profile: DataProfile, seed: int
) -> DataFrame:
    """Assign each todo to a shared list if one is sampled and already exists, otherwise to one of its creator's."""
    rng = Dice(seed, TODO.name)
    candidates = todos.select(
        "id",
        "creator_id",
        "created_at",
        "is_finished",
        "finished_at",
        _pick_own_list_id(rng).alias("own_list"),
        when(
            rng.chance("is_guest", col("guest_share")),
            _pick_shared_list_id(rng, profile),
        ).alias("shared_list"),
    )
    shared_lists = lists.filter(col("id") <= sum(profile.shared_lists.values())).select(
        "id", "created_at"
    )
    list_id = when(
        col("shared_since") <= col("created_at"), col("shared_list")
    ).otherwise(col("own_list"))
    candidates = materialize(candidates)
    is_guest = col("shared_list").isNotNull()
    guest_todos = lookup(
        candidates.filter(is_guest),
        shared_lists.toDF("shared_list", "shared_since"),
        ["shared_list"],
    )
    all_todos = stack([candidates.filter(~is_guest), guest_todos])
    return _with_sampled_text(
        all_todos.withColumn("list_id", list_id), TODO, profile.descriptions, seed
    )


def _pick_own_list_id(rng: Dice) -> Column:
    """Sample the id of one of the creator's lists that exists when the todo is created."""
    elapsed_seconds, lifetime_seconds = (
        (col(end) - col("registration_dt")).cast("bigint")
        for end in ("created_at", "last_login_dt")
    )
    # Subtract one second so that rounding never selects a list created just after the todo.
    existing_list_count = 1 + greatest(
        floor(col("lists") * ((elapsed_seconds - 1) / (lifetime_seconds + 1))), lit(0)
    )
    # The first list is the favorite. Boost it only by the share that exceeds its uniform sampling probability.
    is_favorite = rng.fraction("favourite") * (1 - 1 / col("lists")) < col(
        "favourite_share"
    ) - 1 / col("lists")
    return col("first_list") + when(is_favorite, 0).otherwise(
        rng.below("own_list", existing_list_count)
    )


def _pick_shared_list_id(rng: Dice, profile: DataProfile) -> Column:
    """Sample a shared list id for a guest todo. Shared lists take the lowest ids, ordered by descending volume."""
    buckets = sorted(profile.shared_lists.items(), reverse=True) or [(1, 1)]
    bucket_sizes = [list_count for _, list_count in buckets]
    bucket_index = rng.weighted(
        "shared_class",
        {
            index: todo_count * list_count
            for index, (todo_count, list_count) in enumerate(buckets)
        },
    )
    return element(list(accumulate(bucket_sizes, initial=1)), bucket_index) + rng.below(
        "shared_list", element(bucket_sizes, bucket_index)
    )


def _with_sampled_text(
    rows: DataFrame, entity: Entity, texts: DataFrame, seed: int
) -> DataFrame:
    """Add the text of a random source row to each row, substituting synthetic text where the original is private.

    Slots are sampled uniformly, so the join has no hot key regardless of how common a text is.
    """
    rng = Dice(seed, entity.name)
    fallback_text = concat(lit("Ask "), identities.full_name(rng, "invented"))
    # To reduce shuffle size, derive the slot from the row id in the join condition and drop slots with null text.
    slot = rng.below("text", max(texts.count(), 1))
    joined = rows.join(
        texts.filter(col("text").isNotNull()), slot == col("slot"), "left"
    )
    return joined.select(
        *rows.columns, coalesce("text", fallback_text).alias(entity.label)
    )
