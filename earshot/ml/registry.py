"""Registry of saved models, versioned under ``<warehouse>/models/<name>``."""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from earshot.sources.files import VersionLog
from earshot.sources.warehouse import Warehouse


class SavedModel(NamedTuple):
    version: int
    trained_at: datetime
    path: str
    details: dict


class ModelRegistry:
    def __init__(self, warehouse: Warehouse, name: str):
        self._folder = f"{warehouse.root}/{warehouse.layer_name('models')}/{name}"
        self._log = VersionLog(warehouse.spark, f"{self._folder}/registry")

    def latest(self) -> SavedModel | None:
        record = self._log.latest()
        return record and SavedModel(
            record["version"],
            datetime.fromisoformat(record["trained_at"]),
            f"{self._folder}/{record['folder']}",
            record["details"],
        )

    def reuse_or_train(
        self,
        train: Callable[[str], dict],
        retrain: bool = False,
        max_age: timedelta = timedelta.max,
    ) -> SavedModel:
        """Return the latest model, training first if it is missing or stale, or ``retrain`` is set.

        ``train`` saves a model to the given path and returns its metadata. The version is
        registered only afterwards, so an interrupted run leaves the previous version in use.
        """
        latest_model = self.latest()
        if (
            latest_model
            and not retrain
            and datetime.now(UTC) - latest_model.trained_at < max_age
        ):
            return latest_model
        version = latest_model.version + 1 if latest_model else 1
        folder = uuid.uuid4().hex
        details = train(f"{self._folder}/{folder}")
        trained_at = datetime.now(UTC).isoformat()
        self._log.add(
            version,
            {
                "version": version,
                "trained_at": trained_at,
                "folder": folder,
                "details": details,
            },
        )
        return self.latest()
