"""Test spy for the intermediate results that jobs materialize."""

from shelfcast.sources import scratch


class Staging:
    """Record the latest staged DataFrame and all staging folders for each label."""

    def __init__(self, monkeypatch):
        self.frames = {}
        self._folders = {}
        original_write = scratch._write_and_scan

        def record_and_write(df, folder, **options):
            label = folder.location.name.rpartition("-")[0]
            self.frames[label] = df
            self._folders.setdefault(label, []).append(folder.location)
            return original_write(df, folder, **options)

        monkeypatch.setattr(scratch, "_write_and_scan", record_and_write)

    def left(self, *labels):
        """Return the staging paths that still exist. Each label must have been staged."""
        return [
            location.path
            for label in labels
            for location in self._folders[label]
            if location.exists()
        ]
