"""Table locations for jobs that span multiple layers."""


class Warehouse:
    """Paths of the standard tables under one root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.bronze = self.path("bronze")
        self.file_report = self.path("file_report")
        self.landed_changes = self.path("landed_changes")
        self.silver = self.path("silver")
        self.versioned_silver = self.path("versioned_silver")
        self.gold = self.path("gold")
        self.gold_counts = self.path("gold_counts")
        self.held = self.path("held")
        self.quarantine = self.path("quarantine")
        self.quality_reports = self.path("quality_reports")
        self.audit_log = self.path("audit_log")
        self.run_log = self.path("run_log")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"
