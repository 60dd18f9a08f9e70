"""Turn raw platform logs, entity snapshots and paginated lists into queryable tables with Spark."""

from lakepipe.session import build_session, configure, remove_work_folders

__all__ = ["build_session", "configure", "remove_work_folders"]
