"""Data sources: snapshot tables, project archives, directory trees and live instances."""
