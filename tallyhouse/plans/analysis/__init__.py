"""Result analysis: margins, geographic breakdowns and alternative elector allocations."""
