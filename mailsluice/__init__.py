"""Mail attachment delivery on Spark: find reports in landed mail, store them, and hand them off downstream."""

import sys

from pyspark import cloudpickle

from mailsluice.api import (
    DeliveryError,
    Export,
    Exporter,
    ManifestError,
    Run,
    SettingsError,
    resolve_attachments,
)
from mailsluice.jobs.expiry import Expiry
from mailsluice.jobs.history import RunHistory
from mailsluice.jobs.ingest import BodyTable, MessageTable
from mailsluice.session import build_session
from mailsluice.sinks.stores import file_store, table_store
from mailsluice.sources.landing import read_landing, stream_landing
from mailsluice.sources.mail import LandedMail
from mailsluice.sources.manifest_tree import read_bucket
from mailsluice.sources.tables import Tables

__all__ = [
    "BodyTable",
    "DeliveryError",
    "Expiry",
    "Export",
    "Exporter",
    "LandedMail",
    "ManifestError",
    "MessageTable",
    "Run",
    "RunHistory",
    "SettingsError",
    "Tables",
    "build_session",
    "file_store",
    "read_bucket",
    "read_landing",
    "resolve_attachments",
    "stream_landing",
    "table_store",
]

# Pickle the Python helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
