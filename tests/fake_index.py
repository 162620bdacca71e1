"""A fake search index that keeps its state in files, so that Spark tasks can share it without opening a port."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

from emberwatch.sinks.http import HttpSender, RetryPolicy


class FakeIndex:
    """Stores documents, rejecting with status 429 any that contain the text passed to ``refuse``."""

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir()
        self.refuse(None)

    def refuse(self, text: str | None) -> None:
        (self.folder / "refused").write_text(json.dumps(text))

    def calls(self, method: str) -> list[dict]:
        return [
            json.loads(path.read_text()) for path in self.folder.glob(f"{method}-*")
        ]

    def stored(self) -> list[str]:
        return sorted(
            document for call in self.calls("POST") for document in call["stored"]
        )

    def sender(self, spark: SparkSession, output: Path) -> HttpSender:
        folder = self.folder

        def transport(
            method: str, url: str, parts: list[str]
        ) -> tuple[int | None, str]:
            body = "".join(parts)
            if "unreachable" in url:
                return None, "no route"
            rejected_text = json.loads((folder / "refused").read_text())
            documents = body.split("\n")[1::2]
            stored_documents = [
                document
                for document in documents
                if rejected_text is None or rejected_text not in document
            ]
            (folder / f"{method}-{uuid.uuid4().hex}").write_text(
                json.dumps({"url": url, "body": body, "stored": stored_documents})
            )
            if method == "HEAD" and not any(folder.glob("PUT-*")):
                return 404, ""
            return 200, json.dumps(
                {
                    "items": [
                        {
                            "index": {
                                "status": 201 if document in stored_documents else 429
                            }
                        }
                        for document in documents
                    ]
                }
            )

        return HttpSender(
            spark,
            str(output),
            transport,
            RetryPolicy(attempts=2, pause_seconds=0),
            connections=2,
        )
