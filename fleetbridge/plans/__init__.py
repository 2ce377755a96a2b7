"""Jobs: one function per report or exchange step, taking (spark, tables folder)."""
