"""Evaluation metrics comparing a model with a naive baseline on held-out days."""

import json
import logging
from dataclasses import asdict, dataclass

from adshelf.sources.files import write_text
from adshelf.sources.workspace import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scorecard:
    """Model and baseline scores for one metric. Scores are ``None`` if there was no evaluation data."""

    metric: str
    model: float | None
    baseline: float | None

    def report(self, workspace: Workspace, name: str) -> None:
        """Log the scores and write them to ``scorecards/NAME.json`` in the workspace."""
        logger.info(
            "%s, %s: model %s, baseline %s",
            name,
            self.metric,
            self.model,
            self.baseline,
        )
        write_text(
            workspace.spark,
            workspace.path("scorecards", f"{name}.json"),
            json.dumps(asdict(self)) + "\n",
        )
