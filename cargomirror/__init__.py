"""Incremental replication of a freight forwarder's documents into analytics tables, on Spark."""

from cargomirror.loads.incremental import load_group, replicate
from cargomirror.session import build_session
from cargomirror.sinks import open_replica
from cargomirror.sources import open_source

__all__ = ["build_session", "load_group", "open_replica", "open_source", "replicate"]
