"""Jobs composed from the operators: the layer builds, the refresh, and one
function per report, each taking the session and the folder of input tables."""
