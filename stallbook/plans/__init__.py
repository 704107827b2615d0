"""Job orchestration: report suites, publishing, and first-page report listings."""
