"""Sessions and goal funnels over page views.

A session is a ``sessionid``; its pages are the ``pageurl`` values ordered by
``timestamp`` then ``view_id``.  Views repeating a ``view_id`` are copies and
count once; views with a null url or time are left out of the page list but the
session stays.

Funnel rule (a greedy subsequence match): start with ``k = 0``; for each page in
order, if ``k`` is below the number of steps and the page starts with step
``k`` (literal, case-sensitive prefix), add 1 to ``k``.  The status is 0 (not
entered) when ``k`` is 0, 2 (completed) when ``k`` equals the number of steps,
and 1 (entered) otherwise.  An empty flow gives 0.

Statuses are computed by a distributed greedy walk (``goal_walk``) that
never gathers a session's pages into one array.  ``funnel_status`` states the
same rule over an already ordered page array, for callers that hold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrelay.operators.ordered import carried
from clickrelay.session import new_run_dir

NOT_ENTERED, ENTERED, COMPLETED = 0, 1, 2


def _page_struct() -> Column:
    return F.struct(F.col("timestamp").alias("ts"), F.col("view_id").alias("view_id"),
                    F.col("pageurl").alias("url"))


def _ordered_urls(collected: Column) -> Column:
    """Sort collected (ts, view_id, url) structs, drop copies, keep the urls."""
    return F.transform(F.array_distinct(F.array_sort(collected)), lambda p: p["url"])


def sessionize(views: DataFrame) -> DataFrame:
    """Per session: ordered page list, distinct views and first/last time (epoch ms)."""
    usable = F.col("pageurl").isNotNull() & F.col("timestamp").isNotNull()
    return (views.groupBy("sessionid")
            .agg(F.collect_list(F.when(usable, _page_struct())).alias("_pages"),
                 F.collect_set("view_id").alias("_views"),
                 F.min("timestamp").alias("first_ms"),
                 F.max("timestamp").alias("last_ms"))
            .select("sessionid", _ordered_urls(F.col("_pages")).alias("pages"),
                    F.size("_views").cast("long").alias("views"),
                    "first_ms", "last_ms"))


def funnel_status(pages: Column, flow: Sequence[str]) -> Column:
    """Funnel status (0, 1 or 2) of an ordered page array for one flow."""
    n = len(flow)
    if n == 0:
        return F.lit(NOT_ENTERED)
    steps = F.array(*[F.lit(s) for s in flow])

    def step(k: Column, page: Column) -> Column:
        hit = (k < n) & F.coalesce(page.startswith(F.get(steps, k)), F.lit(False))
        return k + F.when(hit, 1).otherwise(0)

    k = F.aggregate(pages, F.lit(0), step)
    return (F.when(k == 0, F.lit(NOT_ENTERED)).when(k == n, F.lit(COMPLETED))
            .otherwise(F.lit(ENTERED)))


def session_statuses(views: DataFrame, flow: Sequence[str]) -> DataFrame:
    """``sessionid, status`` for one flow."""
    return all_goal_statuses(views, [("flow", list(flow))]).select("sessionid", "status")


def _matched_steps(views: DataFrame, goals: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Each view with every ``(goal_id, step)`` whose prefix its page starts with; ``pos`` is its place in the session.

    The table is written once, so the views are read once however long the flows are.
    """
    url = F.col("pageurl")
    steps = F.array(*[F.when(url.startswith(step), F.struct(F.lit(g).alias("goal_id"), F.lit(i).alias("step")))
                      for g, flow in goals for i, step in enumerate(flow, 1)])
    matched = views.where(url.isNotNull() & F.col("timestamp").isNotNull()).select(
        "sessionid", F.struct("timestamp", "view_id").alias("pos"), F.inline(F.filter(steps, lambda s: s.isNotNull())))
    path = new_run_dir(views.sparkSession, "funnel_steps")
    matched.write.parquet(path)
    return views.sparkSession.read.schema(matched.schema).parquet(path)


def goal_walk(views: DataFrame, goals: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """How far each session gets in each goal that it enters: ``sessionid, goal_id, k, entered, pos``.

    Step ``k`` is the last one reached, ``entered`` and ``pos`` are the places of the
    first and the last step's page.  Each round looks for the first page after
    ``pos`` that starts with the next step, so no session's pages are ever gathered
    in one place; the number of rounds is the longest flow.  Copies of a view have the
    same place and do not change a minimum.
    """
    longest = max((len(flow) for _, flow in goals), default=0)
    if not longest:
        place = "struct<timestamp: bigint, view_id: bigint>"
        return views.sparkSession.createDataFrame([], f"sessionid string, goal_id string, k int, entered {place}, pos {place}")
    matched = _matched_steps(views, goals)
    walk = (matched.where("step = 1").groupBy("sessionid", "goal_id").agg(F.min("pos").alias("pos"))
            .select("sessionid", "goal_id", F.lit(1).alias("k"), F.col("pos").alias("entered"), "pos"))
    for k in range(2, longest + 1):
        pages = matched.where(F.col("step") == k).select(F.col("sessionid").alias("_session"), F.col("goal_id").alias("_goal"), F.col("pos").alias("_next"))
        later = ((F.col("sessionid") == F.col("_session")) & (F.col("goal_id") == F.col("_goal")) & (F.col("k") == k - 1) & (F.col("_next") > F.col("pos")))
        found = F.min("_next")
        walk = (walk.join(pages, later, "left").groupBy("sessionid", "goal_id", "k", "entered", "pos").agg(found.alias("_next"))
                .select("sessionid", "goal_id", F.when(F.col("_next").isNull(), F.col("k")).otherwise(k).alias("k"), "entered",
                        F.coalesce("_next", "pos").alias("pos")))
    return walk


def goal_progress(views: DataFrame, goals: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """``sessionid, goal_id, k``: the number of steps the greedy walk reaches (k >= 1)."""
    return goal_walk(views, goals).select("sessionid", "goal_id", "k")


def completion_times(views: DataFrame, goals: Sequence[tuple[str, Sequence[str]]]
                     ) -> DataFrame:
    """Per completed (session, goal): time of the entering and completing pages, in ms.

    The entering page is the walk's first step and the completing page its
    last, so ``duration_ms`` is how long the visitor took through the funnel.
    """
    lengths = _goal_lengths(goals)
    entered, completed = F.col("entered.timestamp"), F.col("pos.timestamp")
    return goal_walk(views, goals).where(F.element_at(lengths, F.col("goal_id")) == F.col("k")).select(
        "sessionid", "goal_id", entered.alias("entered_ms"), completed.alias("completed_ms"), (completed - entered).alias("duration_ms"))


def _goal_lengths(goals: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Literal map from goal id to its number of steps."""
    return F.create_map(*[F.lit(x) for g, flow in goals for x in (g, len(flow))]).cast("map<string,int>")


def funnels_by_group(walk: DataFrame, groups: DataFrame, goals: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Sessions not entered, entered and completed, per goal and ``group``.

    ``groups`` has a row for each ``group`` of each session; a session may have
    several.  Only sessions that enter a goal are joined; the others follow from each
    group's number of sessions.
    """
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("sessions"))
    done = F.col("k") == F.element_at(_goal_lengths(goals), F.col("goal_id"))
    reached = (walk.join(groups, "sessionid").groupBy("goal_id", "group")
               .agg(F.count_if(~done).alias("entered"), F.count_if(done).alias("completed"))
               .select(F.col("goal_id").alias("_goal"), F.col("group").alias("_group"), "entered", "completed"))
    every = sizes.select("group", "sessions", F.explode(F.array(*[F.lit(g) for g, _ in goals]).cast("array<string>")).alias("goal_id"))
    joined = every.join(reached, (F.col("goal_id") == F.col("_goal")) & F.col("group").eqNullSafe(F.col("_group")), "left")
    entered, completed = (F.coalesce(c, F.lit(0).cast("long")) for c in ("entered", "completed"))
    return joined.select("goal_id", "group", (F.col("sessions") - entered - completed).alias("not_entered"), entered.alias("entered"),
                         completed.alias("completed"))


def page_transitions(views: DataFrame) -> DataFrame:
    """How often one page follows another within a session, and in how many sessions.

    A page is its url without the query.  The previous page is carried along the
    order of views (see ``carried``), so a session may have any number of views.
    """
    usable = views.where(F.col("pageurl").isNotNull() & F.col("timestamp").isNotNull())
    page = F.substring_index("pageurl", "?", 1)
    ordered = usable.select("sessionid", "timestamp", "view_id", page.alias("to_page"), page.alias("from_page")).distinct()
    steps = carried(ordered, ("sessionid",), ("timestamp", "view_id"), ("from_page",), current=False).where("from_page IS NOT NULL")
    return (steps.groupBy("from_page", "to_page", "sessionid").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("from_page", "to_page").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("sessions")))


def all_goal_statuses(views: DataFrame, goals: Sequence[tuple[str, Sequence[str]]]
                      ) -> DataFrame:
    """``sessionid, goal_id, status`` for every session and goal, zeros included.

    Every session gets one row per goal from a literal array of the goals
    (``inline``, not a join), then the walk's reach decides the status.
    """
    lengths = F.array(*[F.struct(F.lit(g).alias("goal_id"), F.lit(len(f)).alias("n"))
                        for g, f in goals]) if goals else F.array().cast(
        "array<struct<goal_id:string,n:int>>")
    sessions = views.select("sessionid").distinct().select("sessionid", F.inline(lengths))
    progress = goal_progress(views, goals)
    joined = sessions.join(progress, ["sessionid", "goal_id"], "left")
    k = F.coalesce(F.col("k"), F.lit(0))
    status = (F.when(k == 0, F.lit(NOT_ENTERED)).when(k == F.col("n"), F.lit(COMPLETED))
              .otherwise(F.lit(ENTERED)))
    return joined.select("sessionid", "goal_id", status.cast("int").alias("status"))


def drop_off(views: DataFrame, goals: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Per goal and step: sessions that reached the step, and those that went no further.

    ``reached`` counts sessions whose walk got to step ``step`` (1-based);
    ``dropped`` those among them that did not reach the next step (for the
    last step, none drop).  Counts come from the walk's reach per session, a
    keyed aggregate with a map-side partial step.
    """
    progress = goal_progress(views, goals)
    steps = F.array(*[F.struct(F.lit(g).alias("goal_id"), F.lit(i + 1).alias("step"),
                               F.lit(step).alias("prefix"), F.lit(len(f)).alias("n"))
                      for g, f in goals for i, step in enumerate(f)]) if any(
        f for _, f in goals) else F.array().cast(
        "array<struct<goal_id:string,step:int,prefix:string,n:int>>")
    per_reach = progress.groupBy("goal_id", "k").agg(F.count(F.lit(1)).alias("sessions"))
    grid = views.sparkSession.range(1).select(F.inline(steps))
    joined = grid.join(per_reach, "goal_id", "left")
    reached = F.sum(F.when(F.col("k") >= F.col("step"), F.col("sessions")).otherwise(0))
    stayed = F.sum(F.when((F.col("k") == F.col("step")) & (F.col("step") < F.col("n")),
                          F.col("sessions")).otherwise(0))
    return (joined.groupBy("goal_id", "step", "prefix")
            .agg(reached.cast("long").alias("reached"), stayed.cast("long").alias("dropped")))


def conversion_summary(statuses: DataFrame) -> DataFrame:
    """Per goal: sessions not entered, entered and completed."""
    def n(status: int) -> Column:
        return F.sum(F.when(F.col("status") == status, 1).otherwise(0)).cast("long")
    return statuses.groupBy("goal_id").agg(n(NOT_ENTERED).alias("not_entered"),
                                           n(ENTERED).alias("entered"),
                                           n(COMPLETED).alias("completed"))


def conversion_sources(views: DataFrame, goals: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Completed goals by the referrer that last brought the visitor, and how many of them it brought in an earlier session.

    A session's source is its first referrer that is not empty.  A session without one
    takes that of its user's latest earlier session that has one; this is carried along
    the order of sessions (see ``carried``), so a user may have any number of them.
    """
    usable = views.where(F.col("pageurl").isNotNull() & F.col("timestamp").isNotNull())
    sessions = usable.groupBy("sessionid").agg(
        F.min(F.struct("timestamp", "view_id", "userid")).alias("first"),
        F.min(F.when(F.col("referrer") != "", F.struct("timestamp", "view_id", "referrer"))).alias("brought"))
    source = F.col("brought.referrer")
    sessions = sessions.select("sessionid", F.col("first.userid").alias("userid"), F.col("first.timestamp").alias("start"), source.alias("own"), source.alias("source"))
    known = carried(sessions.where("userid IS NOT NULL"), ("userid",), ("start", "sessionid"), ("source",))
    credited = known.unionByName(sessions.where("userid IS NULL"))
    earlier = F.col("own").isNull() & F.col("source").isNotNull()
    return (completion_times(views, goals).select("sessionid", "goal_id").join(credited, "sessionid").groupBy("goal_id", "source")
            .agg(F.count(F.lit(1)).alias("conversions"), F.count_if(earlier).alias("from_earlier")))


def page_report(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """Views, sessions, entries, exits, bounces and clicks of every page (its url without the query).

    ``clicks`` has ``sessionid``, ``event_time`` and ``click_count``.  A click belongs to
    the last view of its session that is not later; clicks without one count for the
    page null.  The view is carried along the order of both (see ``carried``).
    """
    usable = (views.where(F.col("pageurl").isNotNull() & F.col("timestamp").isNotNull())
              .select("sessionid", "timestamp", "view_id", F.substring_index("pageurl", "?", 1).alias("page")).distinct())
    place = F.struct("timestamp", "view_id", "page")
    ends = usable.groupBy("sessionid").agg(F.min(place)["page"].alias("entry"), F.max(place)["page"].alias("exit"), F.count(F.lit(1)).alias("n"))
    shown = usable.groupBy("page", "sessionid").agg(F.count(F.lit(1)).alias("views")).groupBy("page").agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("sessions"))
    entries = ends.groupBy(F.col("entry").alias("page")).agg(F.count(F.lit(1)).alias("entries"), F.count_if(F.col("n") == 1).alias("bounces"))
    exits = ends.groupBy(F.col("exit").alias("page")).agg(F.count(F.lit(1)).alias("exits"))

    view = F.struct("view_id", "page")
    events = usable.select("sessionid", F.col("timestamp").alias("at"), F.lit(0).alias("kind"), "view_id", view.alias("view"), F.lit(None).cast("long").alias("n")).unionByName(
        clicks.select("sessionid", F.unix_millis("event_time").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("view_id"),
                      F.lit(None).cast(usable.select(view.alias("view")).schema["view"].dataType).alias("view"), F.col("click_count").cast("long").alias("n")))
    followed = carried(events.where("sessionid IS NOT NULL"), ("sessionid",), ("at", "kind", "view_id"), ("view",)).where("kind = 1")
    lost = events.where("sessionid IS NULL AND kind = 1")
    clicked = (followed.unionByName(lost).groupBy("sessionid", "view").agg(F.sum("n").alias("clicks"))
               .groupBy(F.col("view.page").alias("page")).agg(F.count("view").alias("clicked_views"), F.sum("clicks").alias("clicks")))
    counts = ("views", "sessions", "entries", "exits", "bounces", "clicked_views", "clicks")
    joined = shown.join(entries, "page", "left").join(exits, "page", "left").join(clicked, "page", "full")
    return joined.select("page", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts])
