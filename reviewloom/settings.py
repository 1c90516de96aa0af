"""Thresholds and size limits for building the dataset."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from reviewloom.lexicons import PERSONAL_CARE, Lexicons
from reviewloom.wording import DEFAULT_TEMPLATES, Template

MIN_WORDS = 20
"""Minimum review word count. Shorter reviews have too little content to tag or quote."""

MIN_REVIEWS = 5
"""Minimum number of clean reviews required to generate pairs for a product."""

TRIAL_REVIEWS = 200_000
"""Default limit on raw reviews for a trial run."""

SPLIT_SHARES = {"train": 0.8, "val": 0.1, "test": 0.1}
SPLITS = tuple(SPLIT_SHARES)
SPLIT_SEED = 42

PREVIEW_ROWS = 100

TRAINING_ROWS = 10_000
"""Number of rows in the exported fine-tuning set."""

TOKEN_LIMIT = 512
"""Maximum sequence length in tokens. The trainer truncates longer texts."""

ANSWER_TOKENS = 400
"""Tokens of `TOKEN_LIMIT` reserved for the answer at inference time."""


@dataclass(frozen=True)
class DatasetSettings:
    """All settings that determine the main job's output. By default the job reads the full input."""

    min_words: int = MIN_WORDS
    min_reviews: int = MIN_REVIEWS
    max_reviews: int | None = None
    seed: int = SPLIT_SEED
    preview_rows: int = PREVIEW_ROWS
    lexicons: Lexicons = PERSONAL_CARE
    templates: Sequence[Template] = DEFAULT_TEMPLATES
    capitalized_slots: bool = False

    def fingerprint(self, *extra_values: object) -> str:
        """Hash the settings and any extra JSON-serializable values for later comparison."""
        return hashlib.sha256(
            json.dumps([asdict(self), *extra_values]).encode()
        ).hexdigest()
