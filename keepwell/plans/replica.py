"""Replica reconciliation: remove projects and tasks that no longer exist at the
source from a replicated project tracker, with their child rows.

A task survives only if the source lists it under a project that exists both
at the source and in the replica. Deletes cascade one level to child tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_ghosts(replica_keys: DataFrame, live_keys: DataFrame, key: str = "gid") -> DataFrame:
    """Distinct replica keys that no longer exist at the source."""
    live = live_keys.select(F.col(live_keys.columns[0]).alias(key))
    return replica_keys.select(key).distinct().join(live, key, "left_anti")


def surviving_keys(replica_keys: DataFrame, live_keys: DataFrame, key: str = "gid") -> DataFrame:
    """Keys present both in the replica and at the source."""
    live = live_keys.select(F.col(live_keys.columns[0]).alias(key))
    return replica_keys.select(key).distinct().join(live, key, "left_semi")


def find_orphans(replica_tasks: DataFrame, live_links: DataFrame, kept_projects: DataFrame, key: str = "gid", parent: str = "project") -> DataFrame:
    """Distinct replica task keys to delete: tasks the source does not list under
    any project that is live and in the replica (``kept_projects``)."""
    listed = live_links.join(kept_projects.select(F.col(kept_projects.columns[0]).alias(parent)), parent, "left_semi").select(key)
    return replica_tasks.select(key).distinct().join(listed, key, "left_anti")


@dataclass(frozen=True)
class Edge:
    """A child table whose ``column`` refers to deleted keys; ``where`` optionally
    limits the deletion to some of its rows (for example one resource type)."""

    table: str
    column: str
    where: Column | None = None


def cascade_delete(tables: dict[str, DataFrame], dead: DataFrame, edges: list[Edge]) -> dict[str, DataFrame]:
    """Removes rows referring to a dead key along each edge (one level, not
    recursive). Tables without an edge are returned unchanged."""
    dead_keys = dead.select(F.col(dead.columns[0]).alias("_dead")).distinct()
    out = dict(tables)
    for e in edges:
        df = out[e.table]
        hit = df.join(dead_keys, df[e.column] == dead_keys["_dead"], "left").withColumn("_hit", F.col("_dead").isNotNull()).drop("_dead")
        cond = F.col("_hit") if e.where is None else F.col("_hit") & F.coalesce(e.where, F.lit(False))
        out[e.table] = hit.filter(~cond).drop("_hit")
    return out


def reconcile_replica(
    tables: dict[str, DataFrame],
    live_projects: DataFrame,
    live_links: DataFrame,
    project_edges: list[Edge],
    task_edges: list[Edge],
    allow_empty_source: bool = False,
) -> dict[str, DataFrame]:
    """Removes deleted projects and their rows, then deleted or orphaned tasks and
    their rows. ``tables`` must hold ``projects`` (gid) and ``tasks`` (gid, project).
    An empty live project set would delete everything and is refused unless allowed."""
    if not allow_empty_source and live_projects.limit(1).count() == 0:
        raise ValueError("the source lists no live project; refusing to delete the whole replica")
    projects, tasks = tables["projects"], tables["tasks"]
    dead_projects = find_ghosts(projects, live_projects)
    after_projects = cascade_delete(tables, dead_projects, project_edges)
    kept = surviving_keys(projects, live_projects)
    dead_tasks = find_orphans(tasks, live_links, kept)
    return cascade_delete(after_projects, dead_tasks, task_edges)
