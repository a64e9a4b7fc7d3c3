"""Column expressions: rules and verdicts, strict text parsing, UTC time."""
