"""Job plans: pure DataFrame-to-DataFrame transforms, one module per area."""
