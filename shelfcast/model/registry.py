"""Registry of saved model versions and their stages (Staging and Production)."""

from __future__ import annotations

from collections.abc import Mapping

from shelfcast.errors import DataError
from shelfcast.model.boosting import DemandModel
from shelfcast.model.encoder import FeatureEncoder
from shelfcast.operators.codes import CodeBook
from shelfcast.sources.files import Journal, Location

STAGING, PRODUCTION = "Staging", "Production"


class UnknownVersionError(DataError, LookupError):
    """Raised when no saved model matches the requested stage or version number."""


class ModelRegistry:
    """Stores immutable model versions, numbered from 1 and visible only once fully saved."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._journal = Journal(folder / "_journal")

    @classmethod
    def under(cls, output_folder: Location) -> ModelRegistry:
        """Return the registry shared by all jobs that write to ``output_folder``."""
        return cls(output_folder / "models")

    def register(
        self,
        model: DemandModel,
        metrics: Mapping[str, float] | None = None,
        run_id: str | None = None,
    ) -> int:
        """Save a model as the next version, assign it to Staging and return its version number.

        Idempotent per ``run_id``: if the run already registered a model, return that version.
        """
        run_ids = [entry.get("run_id") for entry in self._state()[1]["versions"]]
        if run_id and run_id in run_ids:
            return run_ids.index(run_id) + 1
        model_folder = self._folder.new_child("model")
        model.save(model_folder)
        revision, state = self._state()
        entry = {
            "folder": model_folder.name,
            "metrics": dict(metrics or {}),
            "run_id": run_id,
        }
        state["versions"].append(entry)
        state["marks"][STAGING] = len(state["versions"])
        self._journal.add(revision + 1, state)
        return len(state["versions"])

    def record_metrics(self, version: int, metrics: Mapping[str, float]) -> None:
        revision, state = self._state()
        self._entry(state, version)["metrics"].update(metrics)
        self._journal.add(revision + 1, state)

    def promote(self, version: int) -> None:
        """Promote a version to Production, replacing the current one."""
        revision, state = self._state()
        self._entry(state, version)
        others = {
            stage: number
            for stage, number in state["marks"].items()
            if number != version
        }
        self._journal.add(
            revision + 1, {**state, "marks": {**others, PRODUCTION: version}}
        )

    def marked(self, stage: str) -> int | None:
        """Return the version assigned to ``stage``, or None if there is none."""
        return self._state()[1]["marks"].get(stage)

    def resolve(self, version: int | str) -> int:
        """Resolve a stage name, integer or numeric string to an existing version number."""
        return self._number(self._state()[1], version)

    def metrics(self, version: int | str) -> dict[str, float]:
        return self._entry(self._state()[1], version)["metrics"]

    def load(self, version: int | str) -> DemandModel:
        """Load a model by version number or stage, using only its saved files."""
        return DemandModel.load(self.folder(version))

    def code_book(self, version: int | str) -> CodeBook:
        """Return the code book for encoding a version's input rows. New names are added to it."""
        return FeatureEncoder.code_book(self.folder(version))

    def folder(self, version: int | str) -> Location:
        return self._folder / self._entry(self._state()[1], version)["folder"]

    def _state(self) -> tuple[int, dict]:
        revision, state = self._journal.latest()
        return revision, state or {"versions": [], "marks": {}}

    def _entry(self, state: dict, version: int | str) -> dict:
        return state["versions"][self._number(state, version) - 1]

    def _number(self, state: dict, version: int | str) -> int:
        number = (
            int(version) if str(version).isdecimal() else state["marks"].get(version)
        )
        if number not in range(1, len(state["versions"]) + 1):
            raise UnknownVersionError(
                f"{self._folder.path} holds no model version {version}"
            )
        return number
