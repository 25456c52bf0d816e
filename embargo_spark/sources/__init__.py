"""Readers and writers: raw extract lines, the stored notice table, exports, result tables."""
