"""Spark jobs that turn raw market price files into indicators, signals and forecasts."""

from candlemill.session import build_session
from candlemill.workspace import Workspace

__all__ = ["Workspace", "build_session"]
