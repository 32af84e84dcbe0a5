"""DataFrame-to-DataFrame operators: stations, readings, interpolation, grids, colors, tiles and layers."""
