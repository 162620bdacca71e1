"""Command-line interface with one command per job. Run ``python -m emberwatch --help`` to list them."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from emberwatch.cli.commands import COMMANDS
from emberwatch.cli.options import Run, add_options
from emberwatch.sinks.bulk import DeliveryError
from emberwatch.sinks.senders import IndexSetupError
