"""Jobs that maintain persisted tables. Each can be interrupted at any point and rerun.

If no `target` folder is given, a job writes to a new one under the shared checkpoint folder.
"""
