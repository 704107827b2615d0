"""Cleanup of superseded files written by a running stream."""

from collections import defaultdict, deque

from stallbook.sources.files import ManagedFolder
from stallbook.sources.store import Draft


class RetentionPolicy:
    """Retains the folders of a stream's last ``versions`` commits. Pre-existing folders are never touched."""

    def __init__(self, versions: int):
        self._versions = max(versions, 1)
        self._own: dict[str, ManagedFolder] = {}
        self._recent: deque[dict[str, set[str]]] = deque()

    def note(self, commit: Draft) -> None:
        """Record the stream's latest commit and delete files that no retained commit references."""
        referenced = defaultdict(set)
        for table in commit.tables.values():
            for folder in table.folders:
                _, name, *partition = folder.split("/")
                referenced[name].update(partition)
        for folder in commit.written:
            if folder.name in referenced:
                self._own[folder.name] = folder
            else:
                folder.remove()
        self._recent.append(dict(referenced))
        if len(self._recent) > self._versions:
            self._drop(self._recent.popleft(), self._recent[0])

    def _drop(
        self, expired: dict[str, set[str]], oldest_retained: dict[str, set[str]]
    ) -> None:
        for name in expired.keys() & self._own.keys():
            if name not in oldest_retained:
                self._own.pop(name).remove()
            elif oldest_retained[name] != expired[name]:
                self._own[name].keep_only(oldest_retained[name])
