"""Shared logger for job progress."""

import logging

log = logging.getLogger("tastegrid")
