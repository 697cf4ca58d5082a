"""Inputs of the loader: landed CSV rows, CSV folders and the event stream."""
